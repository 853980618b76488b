"""Transaction fact models, enriched with account, customer and merchant attributes."""

from pyspark.sql import DataFrame

from ledgerloom.functions.sql import is_in
from ledgerloom.models.accounts import PRODUCT_COLUMNS, Lookups
from ledgerloom.operators.frames import derive, project, union_all
from ledgerloom.operators.joins import join_dimension
from ledgerloom.vocabulary import FAILURE_STATUSES, SUCCESS_STATUSES

SUCCEEDED = is_in("transaction_status", SUCCESS_STATUSES)
FAILED = is_in("transaction_status", FAILURE_STATUSES)
PENDING = "transaction_status = 'pending'"

FACT_COLUMNS = (
    "transaction_id",
    "account_id",
    "customer_id",
    "transaction_ts",
    "transaction_date",
    "status_updated_at",
    "updated_at",
    "amount",
    "currency",
    "transaction_type",
    "transaction_status",
    "payment_method",
    "merchant_id",
    "merchant_category",
    "fee_amount",
    "failure_reason",
    "batch_id",
    "loaded_at",
)
MERCHANT_COLUMNS = (
    "merchant_name",
    "merchant_country",
    "merchant_city",
    "merchant_risk_tier",
    "is_high_risk_merchant",
)

_HOLDER_COLUMNS = (*PRODUCT_COLUMNS, "account_status", "customer_status", "country")
_LINEAGE_COLUMNS = ("batch_id", "source_file_path", "loaded_at")

# The lookup table takes precedence. Statuses missing from it fall back to the known success synonyms.
_IS_SUCCESSFUL = f"coalesce(is_successful_status, {SUCCEEDED})"


def transaction_facts(transactions: DataFrame) -> DataFrame:
    """Map staged transactions to the fact schema used by the finance models."""
    mapped = derive(
        transactions,
        transaction_ts="transaction_timestamp",
        transaction_date="date(transaction_timestamp)",
        transaction_status="status",
    )
    return mapped.selectExpr(*FACT_COLUMNS)


def merchant_directory(merchants: DataFrame) -> DataFrame:
    column_mapping = {
        "risk_tier": "merchant_risk_tier",
        "is_high_risk": "is_high_risk_merchant",
    }
    return merchants.withColumnsRenamed(column_mapping).drop(
        "raw_merchant_id", "source_file_path", "dt"
    )


def enrich_owned_transactions(
    facts: DataFrame,
    customer_accounts: DataFrame,
    merchants: DataFrame,
    lookups: Lookups,
) -> DataFrame:
    """Enrich transactions whose account belongs to their customer, and drop the rest.

    A single join validates ownership and adds both account and customer attributes, so the facts are shuffled
    once instead of three times.
    """
    join_keys = ["account_id", "customer_id"]
    account_holders = customer_accounts.selectExpr(
        *join_keys, *_HOLDER_COLUMNS, "source_file_path"
    )
    return _add_descriptive_columns(
        join_dimension(facts, account_holders, join_keys, "inner"), merchants, lookups
    )


def enrich_transactions(
    facts: DataFrame,
    accounts: DataFrame,
    customers: DataFrame,
    merchants: DataFrame,
    lookups: Lookups,
) -> DataFrame:
    """Enrich all transactions, including those whose account has since been removed or changed owner."""
    accounts = project(
        accounts,
        "account_id",
        *PRODUCT_COLUMNS,
        "account_status",
        account_path="source_file_path",
    )
    customers = project(
        customers,
        "customer_id",
        "customer_status",
        "country",
        customer_path="source_file_path",
    )
    joined = join_dimension(
        join_dimension(facts, accounts, ["account_id"]), customers, ["customer_id"]
    )
    return _add_descriptive_columns(
        derive(joined, source_file_path="coalesce(account_path, customer_path)"),
        merchants,
        lookups,
    )


def _add_descriptive_columns(
    facts: DataFrame, merchants: DataFrame, lookups: Lookups
) -> DataFrame:
    enriched = (
        join_dimension(
            facts,
            merchants.selectExpr("merchant_id", *MERCHANT_COLUMNS),
            ["merchant_id"],
        )
        .join(lookups("transaction_type"), "transaction_type", "left")
        .join(lookups("transaction_status"), "transaction_status", "left")
    )
    return enriched.selectExpr(
        "transaction_id",
        "account_id",
        "customer_id",
        "transaction_ts",
        "transaction_date",
        "status_updated_at",
        "updated_at",
        "amount",
        "currency",
        "fee_amount",
        "failure_reason",
        "transaction_type",
        "transaction_type_label",
        "transaction_flow",
        "transaction_status",
        "payment_method",
        "transaction_status_label",
        "is_successful_status",
        "is_terminal_status",
        "merchant_id",
        "merchant_category",
        *MERCHANT_COLUMNS,
        *_HOLDER_COLUMNS,
        *_LINEAGE_COLUMNS,
    )


def transactions_current(facts: DataFrame, lookups: Lookups) -> DataFrame:
    return project(
        facts.join(lookups("transaction_status"), "transaction_status", "left"),
        "transaction_id",
        "account_id",
        "customer_id",
        "transaction_type",
        "transaction_ts AS transaction_timestamp",
        "amount",
        "currency",
        "merchant_id",
        "merchant_category",
        "transaction_status AS status",
        "payment_method",
        "fee_amount",
        "failure_reason",
        "loaded_at",
        status_updated_at="coalesce(status_updated_at, updated_at)",
        is_successful=_IS_SUCCESSFUL,
        is_failed=FAILED,
        is_pending=PENDING,
    )


def customer_account_summary(
    customer_accounts: DataFrame, facts: DataFrame
) -> DataFrame:
    """Return one row per account and transaction, plus one row for each account with no transactions.

    An outer join from accounts could not split a skewed account's transactions across tasks. Instead, each
    account with no transactions gets a null placeholder row, and the transactions are inner joined to accounts.
    """
    detail_columns = (
        "transaction_ts",
        "transaction_date",
        "amount",
        "currency",
        "transaction_type",
        "transaction_status",
    )
    transactions = facts.selectExpr("account_id", "transaction_id", *detail_columns)
    transacting_accounts = transactions.selectExpr("account_id").distinct()
    unmatched_accounts = customer_accounts.selectExpr("account_id").join(
        transacting_accounts, "account_id", "left_anti"
    )
    with_placeholders = union_all([transactions, unmatched_accounts], fill_missing=True)
    return (
        join_dimension(with_placeholders, customer_accounts, ["account_id"], "inner")
        .selectExpr(
            "account_id",
            "transaction_id",
            "customer_id",
            "customer_status",
            "country",
            *PRODUCT_COLUMNS,
            "account_status",
            "opened_at",
            *detail_columns,
        )
        .drop("plan_tier_rank")
    )


def transaction_details(enriched: DataFrame) -> DataFrame:
    """Return labelled transactions for the finance dashboards."""
    return project(
        enriched,
        "transaction_id",
        "transaction_date",
        "transaction_ts AS transaction_timestamp",
        "account_id",
        "customer_id",
        "transaction_type",
        "transaction_type_label",
        "transaction_flow",
        "amount",
        "currency",
        "transaction_status",
        "transaction_status_label",
        "merchant_id",
        "merchant_category",
        *_HOLDER_COLUMNS,
        *_LINEAGE_COLUMNS,
        is_successful_transaction=_IS_SUCCESSFUL,
    )


def daily_transactions(enriched: DataFrame) -> DataFrame:
    """Return the transaction-level drill-down for the daily finance metrics."""
    return enriched.selectExpr(
        "transaction_id",
        "account_id",
        "customer_id",
        "transaction_ts",
        "transaction_date",
        "amount",
        "currency",
        "transaction_type",
        "transaction_status",
        "merchant_category",
        *_HOLDER_COLUMNS,
        *_LINEAGE_COLUMNS,
    ).drop("plan_tier_rank")


def failed_transactions(enriched: DataFrame) -> DataFrame:
    return enriched.filter(FAILED).selectExpr(
        "transaction_id",
        "transaction_ts",
        "account_id",
        "customer_id",
        "transaction_type_label",
        "transaction_status",
        "failure_reason",
        "amount",
        "currency",
        "merchant_id",
        "merchant_name",
        "merchant_category",
        "account_type_label",
        "plan_tier",
        "country",
    )


def transaction_status_history(history: DataFrame) -> DataFrame:
    return history.selectExpr(
        "transaction_id",
        "valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
        "account_id",
        "customer_id",
        "status",
        "amount",
        "fee_amount",
        "failure_reason",
    )

"""Account dimensions."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from ledgerloom.operators.joins import join_dimension

# Returns a lookup table by name.
Lookups = Callable[[str], DataFrame]

# Columns that describe an account's product.
PRODUCT_COLUMNS = (
    "account_type",
    "account_type_label",
    "account_type_group",
    "account_sub_type",
    "account_sub_type_label",
    "account_sub_type_group",
    "plan_tier",
    "plan_tier_label",
    "plan_tier_rank",
    "is_paid_tier",
)


def labelled_accounts(accounts: DataFrame, lookups: Lookups) -> DataFrame:
    """Join lookup labels onto staged accounts. A subtype is labelled only if it belongs to the account's type."""
    labelled = (
        accounts.join(lookups("account_type"), "account_type", "left")
        .join(lookups("account_sub_type"), ["account_type", "account_sub_type"], "left")
        .join(lookups("plan_tier"), "plan_tier", "left")
    )
    return labelled.selectExpr(
        "account_id",
        "customer_id",
        *PRODUCT_COLUMNS,
        "currency",
        "account_status",
        "opened_at",
        "closed_at",
        "initial_balance",
        "current_balance",
        "batch_id",
        "source_file_path",
        "loaded_at",
    )


def account_enriched(accounts: DataFrame, profiles: DataFrame) -> DataFrame:
    customer_cols = (
        "signup_channel",
        "customer_segment",
        "latest_kyc_status",
        "risk_segment",
    )
    joined = join_dimension(
        accounts, profiles.selectExpr("customer_id", *customer_cols), ["customer_id"]
    )
    return joined.selectExpr(*accounts.columns, *customer_cols)


def customer_accounts(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the owner's status and country to each account. A null source path falls back to the owner's."""
    owners = customers.selectExpr(
        "customer_id",
        "customer_status",
        "country",
        "created_at AS customer_created_at",
        "source_file_path AS owner_file_path",
    )
    return join_dimension(accounts, owners, ["customer_id"]).selectExpr(
        "account_id",
        "customer_id",
        "customer_status",
        "country",
        "customer_created_at",
        *PRODUCT_COLUMNS,
        "account_status",
        "opened_at",
        "batch_id",
        "coalesce(source_file_path, owner_file_path) AS source_file_path",
        "loaded_at",
    )

"""Customer activation and signup funnel models."""

from pyspark.sql import DataFrame

from ledgerloom.functions.sql import share
from ledgerloom.functions.times import whole_days_between
from ledgerloom.operators.frames import derive, project, summarise


def with_first_transaction(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Add each customer's first 'completed' transaction. Other success statuses do not count as activation."""
    first_transactions = summarise(
        transactions.filter("status = 'completed'"),
        ["customer_id"],
        first_transaction_at="min(transaction_timestamp)",
        has_completed_transaction="true",
    )
    return derive(
        customers.join(first_transactions, "customer_id", "left"),
        has_completed_transaction="has_completed_transaction IS TRUE",
        days_to_activation=whole_days_between("created_at", "first_transaction_at"),
    )


def customer_activation(
    customers: DataFrame,
    kyc_status: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
) -> DataFrame:
    account_counts = summarise(accounts, ["customer_id"], account_count="count(*)")
    milestones = (
        with_first_transaction(customers, transactions)
        .join(kyc_status, "customer_id", "left")
        .join(account_counts, "customer_id", "left")
    )
    return project(
        milestones,
        "customer_id",
        "date(created_at) AS signup_date",
        "signup_channel",
        "latest_kyc_application_id IS NOT NULL AS has_kyc",
        "is_kyc_approved IS TRUE AS is_kyc_approved",
        "account_count IS NOT NULL AS has_account",
        "has_completed_transaction",
        "first_transaction_at",
        "first_transaction_at AS activated_at",
        "days_to_activation",
    )


def signup_funnel(activation: DataFrame) -> DataFrame:
    """Count customers per funnel stage. Stages are counted independently, so a later one can exceed an earlier one."""
    return summarise(
        activation,
        ["signup_date", "signup_channel"],
        customers_signed_up="count(*)",
        kyc_submitted="count_if(has_kyc)",
        kyc_approved="count_if(is_kyc_approved)",
        accounts_opened="count_if(has_account)",
        activated_customers="count_if(has_completed_transaction)",
        activation_rate=share("has_completed_transaction"),
    )

"""Predefined analytics queries over a folder of source tables."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.analytics import customers, estimates, journeys, lifecycles
from ledgerloom.models.customers import customer_states
from ledgerloom.models.graph import open_models
from ledgerloom.sources.tables import ParquetFolder


def onboarding_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each registered customer reached KYC submission, approval and account activation, in order."""
    return journeys.onboarding_funnel(open_models(spark, data_dir).export_timeline())


def usage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ordered conversion funnel from account activation to feature use to a completed transaction."""
    return journeys.conversion_funnel(open_models(spark, data_dir).export_timeline())


def journey_conversion_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that a session reaches a completed transfer from each event type."""
    return journeys.conversion_probability(open_models(spark, data_dir).plain_events())


def customer_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer with KYC status and account, transaction and product usage metrics."""
    models = open_models(spark, data_dir)
    return customers.customer_health(
        models.known_customers(),
        models.customer_kyc_status,
        models.stg_accounts,
        models.stg_transactions,
        models.candidate_events(),
    )


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-by-week retention rates for each weekly signup cohort."""
    models = open_models(spark, data_dir)
    return customers.cohort_retention(models.stg_customers, models.candidate_events())


def linked_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers transitively linked by shared emails or phone numbers, for identity review."""
    return customers.group_linked_customers(open_models(spark, data_dir).stg_customers)


def transactions_at_customer_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with its customer's KYC status and risk segment as of the transaction time."""
    models = open_models(spark, data_dir)
    return lifecycles.join_customer_state_as_of(
        models.stg_transactions, customer_states(models.raw("raw_customers"))
    )


def transaction_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and durations of transaction status transitions."""
    return lifecycles.status_transitions(
        ParquetFolder(spark, data_dir).read("raw_transactions")
    )


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the delay between event time and first load for transactions and events, per business date."""
    return lifecycles.arrival_lateness(ParquetFolder(spark, data_dir))


def approx_rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 1-, 7- and 28-day active customers for every day with events."""
    return estimates.rolling_active_customers(
        open_models(spark, data_dir).plain_events()
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 amounts per currency and transaction type."""
    return estimates.amount_quantiles(open_models(spark, data_dir).stg_transactions)


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter customer, account and merchant keys in the raw tables."""
    sources = ParquetFolder(spark, data_dir)
    event_hot_keys = estimates.find_heavy_hitters(
        sources.read("raw_product_events"), ["customer_id"]
    )
    transaction_hot_keys = estimates.find_heavy_hitters(
        sources.read("raw_transactions"), ["account_id", "merchant_id"]
    )
    return event_hot_keys.unionByName(transaction_hot_keys)

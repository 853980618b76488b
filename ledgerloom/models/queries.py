"""Entry points for querying the models over a directory of source tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.defaults import REPORTING_TIME
from ledgerloom.models import customers, export, staging
from ledgerloom.models.graph import SharedModels, open_models
from ledgerloom.sources.tables import ParquetFolder


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently updated version of each customer, with typed columns."""
    return open_models(spark, data_dir).stg_customers


def stg_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed accounts of known customers, deduplicated by latest load, with sub type and plan defaults."""
    return open_models(spark, data_dir).stg_accounts


def stg_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed merchants, deduplicated by latest load."""
    return open_models(spark, data_dir).stg_merchants


def stg_merchants_derived(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placeholder merchants that staging falls back on when there is no usable merchants table."""
    return staging.derive_merchants(
        open_models(spark, data_dir).raw("raw_transactions")
    )


def stg_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest typed version of each transaction, provided its account belongs to its customer."""
    return open_models(spark, data_dir).stg_transactions


def stg_product_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed, deduplicated product events of known customers."""
    return open_models(spark, data_dir).stg_product_events


def stg_kyc_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed KYC applications of known customers, deduplicated by latest load."""
    return open_models(spark, data_dir).stg_kyc_applications


def customer_basics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's status, country and lineage columns, excluding PII."""
    return open_models(spark, data_dir).customer_basics


def customer_kyc_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest KYC application, with one flag per status."""
    return open_models(spark, data_dir).customer_kyc_status


def customer_profile(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Return customers with their latest KYC application, age and tenure."""
    return open_models(spark, data_dir, as_of).customer_profile


def customer_directory(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Return the BI extract of the customer profile."""
    return open_models(spark, data_dir, as_of).customer_directory


def dim_customer_current(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Return the current customer dimension, with full name, approval flag and tenure in days."""
    return open_models(spark, data_dir, as_of).dim_customer_current


def customer_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the full customer history, including versions missed between scheduled snapshots."""
    states = customers.customer_states(
        open_models(spark, data_dir).raw("raw_customers")
    )
    return customers.dim_customer_history(customers.build_full_history(states))


def labelled_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts with lookup labels and groups for their type, sub type and plan."""
    return open_models(spark, data_dir).labelled_accounts


def customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled accounts with the customer's status, country and signup time."""
    return open_models(spark, data_dir).customer_accounts


def account_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled accounts with the customer's channel, segment, risk and KYC status."""
    return open_models(spark, data_dir).account_enriched


def account_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the BI extract of the enriched accounts."""
    return open_models(spark, data_dir).account_directory


def merchant_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return merchants with their category, location and risk attributes."""
    return open_models(spark, data_dir).merchant_directory


def customer_account_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts joined to their customer and transactions, including accounts with no transactions."""
    models = SharedModels(
        ParquetFolder(spark, data_dir),
        ["stg_accounts", "customer_accounts", "stg_transactions"],
    )
    return models.customer_account_summary


def transactions_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current transactions enriched with account, customer, merchant and lookup attributes."""
    return open_models(spark, data_dir).transactions_enriched


def transactions_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current transaction fact table, with success, failure and pending flags."""
    return open_models(spark, data_dir).transactions_current


def transaction_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled transactions used by the finance dashboards."""
    return open_models(spark, data_dir).transaction_details


def daily_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction-level drill-down for the daily finance metrics."""
    return open_models(spark, data_dir).daily_transactions


def failed_transactions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions whose current status is failed or declined, with context for investigation."""
    return open_models(spark, data_dir).failed_transactions


def daily_finance_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven finance KPIs per day and currency."""
    return open_models(spark, data_dir).daily_finance_kpis


def daily_finance_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gross volume, average value and success rate per day and currency."""
    return open_models(spark, data_dir).daily_finance_metrics


def daily_transaction_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts by outcome, volumes and fee revenue per day, across all currencies."""
    return open_models(spark, data_dir).daily_transaction_metrics


def merchant_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts, volume, fees and first and latest transaction times per merchant and category."""
    return open_models(spark, data_dir).merchant_performance


def transaction_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dashboard totals, daily series and breakdowns by status, type and merchant category."""
    return open_models(spark, data_dir).transaction_dashboard


def daily_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event counts, session counts and feature usage per customer, day and platform."""
    return open_models(spark, data_dir).daily_user_activity


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of active users, events, sessions and feature users per day and platform."""
    return open_models(spark, data_dir).daily_active_users


def daily_product_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of events, active customers, sessions and key events."""
    return open_models(spark, data_dir).daily_product_activity


def customer_activation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's onboarding milestones and days to first completed transaction."""
    return open_models(spark, data_dir).customer_activation


def signup_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer counts for each funnel stage by signup date and channel."""
    return open_models(spark, data_dir).signup_funnel


def kyc_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return KYC applications with their time to review and status flags."""
    return open_models(spark, data_dir).kyc_funnel


def kyc_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return application counts, mean risk score and outcome rates per submission date, status and level."""
    return open_models(spark, data_dir).kyc_risk


def events_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product events and KYC milestones as one analytics event feed with deterministic insert ids."""
    return open_models(spark, data_dir).events_export


def events_export_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow-listed properties exported with each event."""
    return export.export_properties(open_models(spark, data_dir).events_export)


def export_event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and time range per event name, for review before export."""
    return export.export_summary(open_models(spark, data_dir).export_timeline())

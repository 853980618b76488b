"""Query entry points that run data tests and raw table reports against a folder of source tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.defaults import REPORTING_TIME
from ledgerloom.models.graph import Layer, SharedModels, models_in, open_models
from ledgerloom.quality import freshness, integrity, raw_reports, suite
from ledgerloom.quality.assertions import assertion_failures
from ledgerloom.quality.data_tests import failing_values, run_tests
from ledgerloom.quality.payload_fields import profile_payload_fields
from ledgerloom.sources.store import TableStore
from ledgerloom.sources.tables import ParquetFolder


def source_freshness(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Check the time since each raw table's latest load against its freshness thresholds."""
    return freshness.source_freshness(ParquetFolder(spark, data_dir), now)


def batch_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and broken references for each loaded batch across the six raw tables."""
    return integrity.batch_integrity(ParquetFolder(spark, data_dir))


def verify_loaded_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate that each batch has customers, accounts and transactions whose references resolve within the batch."""
    return integrity.batch_verdicts(ParquetFolder(spark, data_dir))


def raw_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per table, batch and source object to show raw storage usage."""
    return raw_reports.row_counts(ParquetFolder(spark, data_dir))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and value types in the raw payloads, with their frequency and first and last load times."""
    return profile_payload_fields(ParquetFolder(spark, data_dir))


def duplicate_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records loaded into a raw table more than once from the same source object."""
    return raw_reports.duplicate_records(ParquetFolder(spark, data_dir))


def orphan_transaction_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account ids referenced by raw transactions but missing from raw accounts."""
    return raw_reports.orphan_accounts(ParquetFolder(spark, data_dir))


def batch_id_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's customer, account and merchant id ranges, to detect sequence resets."""
    return raw_reports.id_ranges(ParquetFolder(spark, data_dir))


def batch_time_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's row count and business time range for transactions and product events."""
    return raw_reports.time_ranges(ParquetFolder(spark, data_dir))


def latest_entity_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest raw record for the customers, accounts, merchants and transactions with the highest ids."""
    return raw_reports.latest_entity_state(ParquetFolder(spark, data_dir))


def max_id_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest customer, account and merchant id numbers in use."""
    return raw_reports.max_id_numbers(ParquetFolder(spark, data_dir))


def batch_number_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute deterministic starting id numbers for each batch's customers and accounts."""
    return raw_reports.number_offsets(ParquetFolder(spark, data_dir))


def test_not_null_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the not-null and uniqueness tests on the columns that joins and reports depend on."""
    models = SharedModels(ParquetFolder(spark, data_dir), models_in(Layer.STAGING))
    results = run_tests(spark, models.relation, suite.ESSENTIAL_TESTS)
    return results.selectExpr("model", "column_name", "test_name", "failures", "passed")


def test_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that staged codes exist in their lookup tables and foreign keys exist in their parent tables."""
    models = SharedModels(
        ParquetFolder(spark, data_dir),
        ["stg_customers", "stg_accounts", "stg_transactions"],
    )
    results = run_tests(spark, models.relation, suite.RELATIONSHIP_TESTS)
    return results.selectExpr(
        "model", "column_name", "failures", "distinct_values", "passed"
    )


def test_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged risk tiers, KYC levels and event names that aren't among the accepted values."""
    return failing_values(
        open_models(spark, data_dir).relation, suite.ACCEPTED_VALUE_TESTS
    )


def test_business_assertions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts and transactions that violate a business rule."""
    return assertion_failures(open_models(spark, data_dir))


def daily_test_suite(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Run every declared test, from sources to marts. Pass the result to `suite.require_passed` to raise on failure."""
    models = SharedModels(
        ParquetFolder(spark, data_dir),
        [*models_in(Layer.STAGING), "transactions_enriched"],
        as_of,
    )
    return suite.run_suite(models, TableStore.temporary(spark))

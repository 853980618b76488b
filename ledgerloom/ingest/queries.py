"""Predefined queries for inspecting the landing zone through the `landing_lines` table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.defaults import BACKLOG_LOAD_TIME, LANDING_ORIGIN
from ledgerloom.ingest import line_checks, publish, reconcile, triage, validation
from ledgerloom.ingest.envelopes import Envelope, prepare_lines, wrap_in_envelope
from ledgerloom.operators.frames import from_rows
from ledgerloom.sources.landing import LandingFolder
from ledgerloom.sources.store import TableStore
from ledgerloom.sources.tables import ParquetFolder


def _read_landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ParquetFolder(spark, data_dir).read("landing_lines")


def landing_line_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every line with its number, batch and verdict, and write malformed lines to a temporary quarantine."""
    return triage.triage_and_quarantine(
        _read_landing_lines(spark, data_dir), TableStore.temporary(spark)
    )


def landing_envelopes(
    spark: SparkSession,
    data_dir: str,
    origin: str = LANDING_ORIGIN,
    loaded_at: datetime = BACKLOG_LOAD_TIME,
) -> DataFrame:
    """Return each record in the batch loader's envelope: canonical JSON, its hash, a surrogate id and lineage."""
    envelope = Envelope(origin, loaded_at, surrogate_ids=True, records_name_batch=True)
    return wrap_in_envelope(
        prepare_lines(_read_landing_lines(spark, data_dir)).filter("verdict = 'ok'"),
        envelope,
    ).selectExpr(
        "line_id",
        "domain",
        "raw_id",
        "payload",
        "raw_record_hash",
        "source_object_key",
        "source_file_path",
        "dt",
        "batch_id",
        "updated_at",
    )


def landing_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that the raw tables would reject for a malformed id or a disallowed value."""
    return triage.find_rule_violations(_read_landing_lines(spark, data_dir))


def landing_reference_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count referential integrity violations within each complete batch."""
    return validation.count_reference_violations(_read_landing_lines(spark, data_dir))


def landing_value_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers, accounts, transactions and events with unknown codes, per complete batch."""
    return validation.count_line_violations(
        _read_landing_lines(spark, data_dir), line_checks.VALUE_CHECKS
    )


def landing_kyc_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count KYC applications with invalid values or an inconsistent review state, per complete batch."""
    return validation.count_line_violations(
        _read_landing_lines(spark, data_dir), line_checks.KYC_CHECKS
    )


def landing_transaction_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return landed transactions whose account is neither loaded nor landed, or belongs to another customer."""
    sources = ParquetFolder(spark, data_dir)
    return validation.find_account_mismatches(
        sources.read("landing_lines"), sources.read("raw_accounts")
    )


def landing_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ids duplicated within an object, distinguishing exact duplicates from conflicting records."""
    return validation.find_duplicate_ids(_read_landing_lines(spark, data_dir))


def publish_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the valid records to a temporary landing zone and return a manifest of its folders."""
    destination = LandingFolder.temporary(spark)
    publish.publish_records(_read_landing_lines(spark, data_dir), destination)
    return publish.build_folder_manifest(destination)


def correct_published_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the records, fill in missing account sub types and tiers, and list the resulting records per folder."""
    landing = LandingFolder.temporary(spark)
    publish.publish_records(_read_landing_lines(spark, data_dir), landing)
    republished = [
        (folder, True)
        for folder in publish.fill_account_defaults(landing, replace=True)
    ]
    flags = from_rows(spark, republished, "folder string, republished boolean")
    return (
        publish.count_folder_records(landing)
        .join(flags, "folder", "left")
        .fillna(False)
    )


def reconcile_landing_with_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each object is fully loaded, partially loaded, not loaded, changed since loading, or deleted."""
    return reconcile.reconcile_objects(
        _read_landing_lines(spark, data_dir), ParquetFolder(spark, data_dir)
    )

"""Predefined event delivery queries over a folder of source tables. None of them makes network calls."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.defaults import DELIVERY_START, REPORTING_TIME
from ledgerloom.delivery import sync
from ledgerloom.delivery.payloads import get_pending_events, with_payloads
from ledgerloom.delivery.receivers import StubReceiver
from ledgerloom.models.graph import Models
from ledgerloom.sources.store import TableStore
from ledgerloom.sources.tables import ParquetFolder


def pending_event_payloads(
    spark: SparkSession, data_dir: str, start: datetime = DELIVERY_START
) -> DataFrame:
    """Return every exported event pending delivery, with its JSON payload."""
    sources = ParquetFolder(spark, data_dir)
    pending_events = get_pending_events(
        Models(sources).events_export, sources.read(sync.SYNC_LOG), start
    )
    return with_payloads(pending_events).selectExpr(
        "insert_id", "event_name", "event_time", "payload"
    )


def sync_status_report(
    spark: SparkSession, data_dir: str, start: datetime = DELIVERY_START
) -> DataFrame:
    """Report delivery progress: counts by status, successes by event name and the delivered time range."""
    return sync.status_report(ParquetFolder(spark, data_dir).read(sync.SYNC_LOG), start)


def event_sync_backfill(
    spark: SparkSession, data_dir: str, start: datetime = DELIVERY_START
) -> DataFrame:
    """Simulate a full backfill against a copy of the sync log, and return each event's request number and position."""
    sources = ParquetFolder(spark, data_dir)
    store = TableStore.copy_of(sources, [sync.SYNC_LOG])
    pending_events = get_pending_events(
        Models(sources).events_export, sync.read_log(store), start
    )
    results = sync.send_backlog(
        pending_events, store, sync.Delivery(StubReceiver(), start), REPORTING_TIME
    )
    return results.selectExpr(
        "insert_id", "event_time", "request_number", "position", "was_retry"
    )

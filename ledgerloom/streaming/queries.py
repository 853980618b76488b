"""Query wrappers for the streaming jobs. Each processes all available source data into a temporary store."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.defaults import DELIVERY_START, LANDING_ORIGIN
from ledgerloom.delivery.receivers import StubReceiver
from ledgerloom.delivery.sync import SYNC_LOG, Delivery
from ledgerloom.domains import DOMAINS
from ledgerloom.models.customers import dim_customer_history
from ledgerloom.models.graph import Models
from ledgerloom.sources.store import TableStore
from ledgerloom.sources.tables import ParquetFolder
from ledgerloom.streaming import ingest, state, totals
from ledgerloom.streaming.delivery import deliver_events
from ledgerloom.streaming.sink import StoreSink


def stream_landing_ingest(
    spark: SparkSession, data_dir: str, origin: str = LANDING_ORIGIN
) -> DataFrame:
    """Stream landing lines into a copy of the raw tables and return each object's line counts by outcome."""
    sources = ParquetFolder(spark, data_dir)
    store = TableStore.copy_of(sources, [domain.raw_table for domain in DOMAINS])
    ingest.ingest_lines(
        sources.stream("landing_lines"), StoreSink(store), origin
    ).awaitTermination()
    return ingest.get_ingest_totals(store.current())


def stream_transaction_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's latest status from a stream of possibly out-of-order updates."""
    sources = ParquetFolder(spark, data_dir)
    store = TableStore.temporary(spark)
    state.track_transactions(
        sources.stream("raw_transactions"), StoreSink(store)
    ).awaitTermination()
    return store.read(state.TRANSACTION_STATE_TABLE).selectExpr(
        "transaction_id",
        "account_id",
        "customer_id",
        "status",
        "amount",
        "currency",
        "fee_amount",
        "failure_reason",
        "status_updated_at",
        "updated_at",
        "loaded_at",
    )


def stream_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate product events and return the latest version of each with its delivery count."""
    sources = ParquetFolder(spark, data_dir)
    store = TableStore.temporary(spark)
    state.deduplicate_events(
        sources.stream("raw_product_events"), StoreSink(store)
    ).awaitTermination()
    return store.read(state.DISTINCT_EVENTS_TABLE).selectExpr(
        "event_id",
        "customer_id",
        "session_id",
        "event_name",
        "event_timestamp",
        "feature_name",
        "loaded_at",
        "first_loaded_at",
        "delivery_count",
    )


def stream_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full customer history, inserting late-arriving versions between existing ones."""
    sources = ParquetFolder(spark, data_dir)
    store = TableStore.temporary(spark)
    state.track_customer_history(
        sources.stream("raw_customers"), StoreSink(store)
    ).awaitTermination()
    return dim_customer_history(store.read(state.CUSTOMER_HISTORY_TABLE))


def stream_slot_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed product events by name and 20-minute slot."""
    sources = ParquetFolder(spark, data_dir)
    store = TableStore.temporary(spark)
    totals.count_slot_activity(
        sources.stream("raw_product_events"), StoreSink(store)
    ).awaitTermination()
    return store.read(totals.SLOT_ACTIVITY_TABLE)


def stream_daily_active_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily active customers and sessions from the event stream."""
    sources = ParquetFolder(spark, data_dir)
    store = TableStore.temporary(spark)
    totals.estimate_daily_activity(
        sources.stream("raw_product_events"), StoreSink(store)
    ).awaitTermination()
    return store.read(totals.DAILY_ACTIVITY_TABLE)


def stream_daily_finance_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily finance KPIs incrementally as transactions arrive and change status."""
    sources = ParquetFolder(spark, data_dir)
    store = TableStore.temporary(spark)
    accounts = Models(sources).stg_accounts
    totals.track_finance_kpis(
        sources.stream("raw_transactions"), accounts, StoreSink(store)
    ).awaitTermination()
    return totals.live_finance_kpis(store.current())


def stream_event_delivery(
    spark: SparkSession, data_dir: str, start: datetime = DELIVERY_START
) -> DataFrame:
    """Dry-run streaming milestone delivery against a copy of the sync log and return the new successful entries."""
    sources = ParquetFolder(spark, data_dir)
    store = TableStore.copy_of(sources, [SYNC_LOG])
    events = sources.stream("raw_product_events")
    customers = Models(sources).known_customers()
    deliver_events(
        events, customers, StoreSink(store), Delivery(StubReceiver(), start)
    ).awaitTermination()
    is_delivered = "sync_status = 'success'"
    new_deliveries = (
        store.read(SYNC_LOG)
        .filter(is_delivered)
        .join(sources.read(SYNC_LOG).filter(is_delivered), "insert_id", "anti")
    )
    return new_deliveries.selectExpr(
        "insert_id",
        "event_name",
        "distinct_id",
        "source_event_id",
        "event_time",
        "sync_status",
        "response_code",
    )

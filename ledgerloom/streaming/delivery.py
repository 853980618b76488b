"""Streaming delivery of product milestone events."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.delivery.payloads import get_pending_events
from ledgerloom.delivery.sync import SYNC_LOG, Delivery, read_log, send_backlog
from ledgerloom.models.export import export_product_events
from ledgerloom.models.staging import event_versions
from ledgerloom.operators.joins import semi_join_parent
from ledgerloom.operators.versions import first_per_key
from ledgerloom.session import checkpoint
from ledgerloom.sources.schemas import SOURCE_SCHEMAS
from ledgerloom.streaming.sink import StoreSink


def deliver_events(
    raw_product_events_df: DataFrame,
    customers_df: DataFrame,
    sink: StoreSink,
    config: Delivery,
) -> StreamingQuery:
    """Send milestone events for customers known at startup, skipping events the sync log marks as delivered.

    The sync log is the only state, so a micro-batch replayed after a restart resends only its unlogged events.
    Failed requests are logged and left for the hourly job to retry.
    """
    customers_df = checkpoint(customers_df.selectExpr("customer_id"))

    def deliver_batch(batch_df: DataFrame, _: int) -> None:
        exported_df = export_product_events(
            semi_join_parent(event_versions(batch_df), customers_df, ["customer_id"])
        )
        events_df = checkpoint(
            first_per_key(exported_df, ["insert_id"], ["event_properties"])
        )
        sync_log_df = semi_join_parent(read_log(sink.store), events_df, ["insert_id"])
        send_backlog(
            get_pending_events(events_df, sync_log_df, config.start), sink.store, config
        )

    sink.create({SYNC_LOG: SOURCE_SCHEMAS[SYNC_LOG]})
    return sink.start(raw_product_events_df, "event_delivery", deliver_batch)

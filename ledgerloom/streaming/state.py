"""Streams that maintain one row per key by merging each micro-batch into a state table."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.functions.sql import comma_join
from ledgerloom.models import staging
from ledgerloom.models.customers import build_full_history, customer_states
from ledgerloom.operators.frames import project, summarise, union_all
from ledgerloom.operators.joins import semi_join_parent
from ledgerloom.plans.winners import LATEST_TRANSACTIONS
from ledgerloom.session import checkpoint
from ledgerloom.sources.store import Transaction
from ledgerloom.streaming.sink import StoreSink, empty_batch_like

TRANSACTION_STATE_TABLE = "live_transactions"
DISTINCT_EVENTS_TABLE = "live_events"
CUSTOMER_HISTORY_TABLE = "live_customer_history"

# Load metadata comes first so that max(struct(...)) selects the latest delivery.
_EVENT_COLUMNS = (
    "loaded_at",
    "dt",
    "batch_id",
    "id",
    "customer_id",
    "session_id",
    "event_name",
    "event_timestamp",
    "feature_name",
)


def track_transactions(raw_transactions: DataFrame, sink: StoreSink) -> StreamingQuery:
    """Maintain the latest version of each transaction, ignoring older versions that arrive late."""
    dedup_plan = replace(LATEST_TRANSACTIONS, table=TRANSACTION_STATE_TABLE)

    def merge_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        dedup_plan.merge(transaction, dedup_plan.pick(batch_df))

    sink.create(
        {
            TRANSACTION_STATE_TABLE: dedup_plan.parse(
                empty_batch_like(raw_transactions)
            ).schema
        }
    )
    return sink.merge(raw_transactions, TRANSACTION_STATE_TABLE, merge_batch)


def deduplicate_events(
    raw_product_events: DataFrame, sink: StoreSink
) -> StreamingQuery:
    """Keep the latest delivery of each event, with its delivery count and first load time."""

    def parse_deliveries(batch_df: DataFrame) -> DataFrame:
        versions = staging.event_versions(batch_df, with_properties=False)
        return project(
            versions,
            "event_id",
            *_EVENT_COLUMNS,
            first_loaded_at="loaded_at",
            delivery_count="1L",
        )

    def merge_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        merged = summarise(
            _union_with_stored(
                transaction,
                DISTINCT_EVENTS_TABLE,
                parse_deliveries(batch_df),
                "event_id",
            ),
            ["event_id"],
            kept=f"max(struct({comma_join(_EVENT_COLUMNS)}))",
            first_loaded_at="min(first_loaded_at)",
            delivery_count="sum(delivery_count)",
        )
        events = merged.selectExpr(
            "event_id", "kept.*", "first_loaded_at", "delivery_count"
        )
        transaction.upsert(DISTINCT_EVENTS_TABLE, events, ["event_id"])

    sink.create(
        {
            DISTINCT_EVENTS_TABLE: parse_deliveries(
                empty_batch_like(raw_product_events)
            ).schema
        }
    )
    return sink.merge(raw_product_events, DISTINCT_EVENTS_TABLE, merge_batch)


def track_customer_history(raw_customers: DataFrame, sink: StoreSink) -> StreamingQuery:
    """Store every customer version, rebuilding all validity intervals of affected customers in the same commit."""

    def merge_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        states = _union_with_stored(
            transaction,
            CUSTOMER_HISTORY_TABLE,
            customer_states(batch_df),
            "customer_id",
        )
        transaction.upsert(
            CUSTOMER_HISTORY_TABLE, build_full_history(states), ["customer_id"]
        )

    sink.create(
        {
            CUSTOMER_HISTORY_TABLE: customer_states(
                empty_batch_like(raw_customers)
            ).schema.add("valid_to", "timestamp")
        }
    )
    return sink.merge(raw_customers, CUSTOMER_HISTORY_TABLE, merge_batch)


def _union_with_stored(
    transaction: Transaction, table: str, incoming_df: DataFrame, key_col: str
) -> DataFrame:
    """Union the incoming rows with the stored rows that share their keys."""
    if not transaction.parts(table):
        return incoming_df
    incoming_df = checkpoint(incoming_df)
    stored_df = semi_join_parent(
        transaction.read(table), incoming_df.selectExpr(key_col).distinct(), [key_col]
    )
    return union_all([incoming_df, stored_df.selectExpr(*incoming_df.columns)])

"""Streams that maintain running aggregates per time slot or day."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.functions.payload import read_payload, text, timestamp
from ledgerloom.functions.sketches import distinct_estimate
from ledgerloom.functions.sql import literal
from ledgerloom.functions.times import batch_id_of, slot_start
from ledgerloom.models import finance, staging
from ledgerloom.models.transactions import transaction_facts
from ledgerloom.operators.frames import project, summarise, union_all
from ledgerloom.operators.joins import (
    join_dimension,
    semi_join_parent,
    anti_join_parent,
)
from ledgerloom.plans.winners import LATEST_TRANSACTIONS
from ledgerloom.session import checkpoint
from ledgerloom.sources.spans import Span
from ledgerloom.sources.store import StoreVersion, Transaction
from ledgerloom.streaming.sink import StoreSink, empty_batch_like

SLOT_ACTIVITY_TABLE = "live_slot_activity"
COUNTED_EVENTS_TABLE = "live_slot_events"
DAILY_ACTIVITY_TABLE = "live_daily_activity"
FINANCE_KPIS_TABLE = "live_finance_kpis"
FINANCE_CONTRIBUTIONS_TABLE = "live_finance_contributions"


def count_slot_activity(
    raw_product_events: DataFrame, sink: StoreSink
) -> StreamingQuery:
    """Count events by name and 20-minute event-time slot. Exact duplicates are counted once.

    Previously counted events are tracked in a table. Streaming `dropDuplicates` would not need that table, but
    it shuffles every copy of an event to the same task.
    """
    group_cols = ["slot_start", "event_name"]

    def merge_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        events = staging.event_versions(batch_df, with_properties=False).filter(
            "event_timestamp IS NOT NULL"
        )
        incoming_events = events.selectExpr(
            "struct(event_id, event_name, event_timestamp) AS event"
        ).distinct()
        if transaction.parts(COUNTED_EVENTS_TABLE):
            incoming_events = _filter_uncounted_events(
                checkpoint(incoming_events), transaction.read(COUNTED_EVENTS_TABLE)
            )
        new_events = transaction.append(
            COUNTED_EVENTS_TABLE, incoming_events
        ).selectExpr("event.*")
        partial_counts = [
            project(
                new_events,
                "event_name",
                slot_start=slot_start("event_timestamp"),
                event_count="1L",
            )
        ]
        if transaction.parts(SLOT_ACTIVITY_TABLE) and (
            slot_range := Span.of(partial_counts[0], "slot_start")
        ):
            affected_slots = partial_counts[0].select("slot_start").distinct()
            partial_counts.append(
                semi_join_parent(
                    transaction.read(SLOT_ACTIVITY_TABLE, slot_range),
                    affected_slots,
                    ["slot_start"],
                )
            )
        slot_counts = summarise(
            union_all(partial_counts, fill_missing=True),
            group_cols,
            dt="date(slot_start)",
            batch_id=batch_id_of("slot_start"),
            event_count="sum(event_count)",
        )
        transaction.upsert(SLOT_ACTIVITY_TABLE, slot_counts, ["slot_start"])

    sink.create(
        {
            COUNTED_EVENTS_TABLE: "event struct<event_id: string, event_name: string, event_timestamp: timestamp>",
            SLOT_ACTIVITY_TABLE: "slot_start timestamp, event_name string, dt date, batch_id string, event_count bigint",
        }
    )
    return sink.merge(raw_product_events, SLOT_ACTIVITY_TABLE, merge_batch)


def estimate_daily_activity(
    raw_product_events: DataFrame, sink: StoreSink
) -> StreamingQuery:
    """Count deliveries per day and estimate distinct customers and sessions with two fixed-size sketches."""
    deliveries = read_payload(
        raw_product_events,
        event_date=f"date({timestamp('event_timestamp')})",
        customer_id=text("customer_id"),
        session_id=text("session_id"),
    )
    daily_activity = summarise(
        deliveries.filter("event_date IS NOT NULL"),
        ["event_date"],
        delivery_count="count(*)",
        active_customers=distinct_estimate("customer_id"),
        sessions=distinct_estimate("session_id"),
    )
    return sink.upsert(daily_activity, DAILY_ACTIVITY_TABLE, ["event_date"])


def track_finance_kpis(
    raw_transactions: DataFrame, accounts: DataFrame, sink: StoreSink
) -> StreamingQuery:
    """Maintain daily finance KPIs and their underlying sums, using the staged accounts as of stream startup.

    When a newer version of a transaction arrives, the previous contribution is retracted and the new one added.
    Daily totals are never recomputed from scratch.
    """
    join_keys = ["account_id", "customer_id"]
    account_lookup = checkpoint(project(accounts, *join_keys, is_counted="true"))
    dedup_plan = replace(LATEST_TRANSACTIONS, table=FINANCE_CONTRIBUTIONS_TABLE)

    def compute_contribution(versions: DataFrame, sign: int) -> DataFrame:
        return project(
            finance.kpi_sums(transaction_facts(versions.filter("is_counted"))),
            "*",
            sign=str(sign),
        )

    def prepare_batch(batch_df: DataFrame) -> DataFrame:
        return join_dimension(dedup_plan.pick(batch_df), account_lookup, join_keys)

    def aggregate_kpis(contributions: list[DataFrame]) -> DataFrame:
        sum_exprs = {name: f"sum(sign * {name})" for name in finance.KPI_SUMS}
        sums = summarise(
            union_all(contributions, fill_missing=True),
            finance.DAY_AND_CURRENCY,
            **sum_exprs,
        )
        return finance.with_kpis(sums.filter("transactions > 0"))

    def merge_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        previous_snapshot = sink.store.current()
        new_versions = dedup_plan.merge(transaction, prepare_batch(batch_df))
        contributions = [compute_contribution(new_versions, 1)]
        if previous_snapshot.parts(FINANCE_KPIS_TABLE):
            superseded = semi_join_parent(
                previous_snapshot.read(FINANCE_CONTRIBUTIONS_TABLE),
                new_versions,
                ["transaction_id"],
            )
            contributions += [
                compute_contribution(superseded, -1),
                project(previous_snapshot.read(FINANCE_KPIS_TABLE), "*", sign="1"),
            ]
        transaction.replace(FINANCE_KPIS_TABLE, aggregate_kpis(contributions))

    if not sink.store.current().exists(FINANCE_KPIS_TABLE):
        sink.create(
            {
                FINANCE_KPIS_TABLE: aggregate_kpis(
                    [
                        compute_contribution(
                            prepare_batch(empty_batch_like(raw_transactions)), 1
                        )
                    ]
                ).schema
            }
        )
    return sink.merge(raw_transactions, FINANCE_KPIS_TABLE, merge_batch)


def live_finance_kpis(snapshot: StoreVersion) -> DataFrame:
    """Return the daily finance KPIs computed so far by `track_finance_kpis`."""
    return snapshot.read(FINANCE_KPIS_TABLE).drop(*finance.KPI_SUMS)


def _filter_uncounted_events(
    incoming_events: DataFrame, counted_events: DataFrame
) -> DataFrame:
    """Drop incoming events that have already been counted.

    Counted events are read only from the earliest incoming timestamp onward, and filtered instead of shuffled.
    """
    earliest_micros = incoming_events.selectExpr(
        "unix_micros(min(event.event_timestamp))"
    ).first()[0]
    recent_events = counted_events.filter(
        f"event.event_timestamp >= timestamp_micros(bigint({literal(earliest_micros)}))"
    )
    return anti_join_parent(
        incoming_events,
        semi_join_parent(recent_events, incoming_events, ["event"]),
        ["event"],
    )

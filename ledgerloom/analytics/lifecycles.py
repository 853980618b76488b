"""Record lifecycle analytics: status transitions, point-in-time customer state and late-arriving data."""

from pyspark.sql import DataFrame

from ledgerloom.functions.payload import read_payload, text, timestamp
from ledgerloom.functions.times import micros_between
from ledgerloom.models.staging import LAST_LOADED, transaction_versions
from ledgerloom.operators.frames import project, summarise, union_all
from ledgerloom.operators.history import join_as_of
from ledgerloom.operators.medians import summarise_with_median
from ledgerloom.operators.sequences import with_previous
from ledgerloom.operators.versions import first_per_key
from ledgerloom.quality.raw_reports import BUSINESS_TIME_FIELDS
from ledgerloom.sources.tables import Tables

_MICROS_PER_HOUR = 3_600_000_000


def join_customer_state_as_of(
    transactions: DataFrame, customer_states: DataFrame
) -> DataFrame:
    """Join each transaction to its customer's KYC status and risk segment as of the transaction timestamp."""
    versions = first_per_key(
        customer_states, ["customer_id", "valid_from"], LAST_LOADED
    )
    facts = transactions.selectExpr(
        "transaction_id", "customer_id", "transaction_timestamp", "amount"
    )
    joined = join_as_of(
        facts,
        versions.selectExpr("customer_id", "valid_from", "kyc_status", "risk_segment"),
        key="customer_id",
        moment="transaction_timestamp",
        fact_id="transaction_id",
    )
    return project(
        joined,
        *facts.columns,
        version_valid_from="version.valid_from",
        kyc_status_then="version.kyc_status",
        risk_segment_then="version.risk_segment",
        was_kyc_approved="version.kyc_status <=> 'approved'",
    )


def status_transitions(raw_transactions: DataFrame) -> DataFrame:
    """Count transitions between each pair of statuses, with durations measured from the start of the prior status."""
    keys = ["transaction_id"]
    order_by = ["version_at"]
    valid_versions = transaction_versions(raw_transactions).filter(
        "status IS NOT NULL AND version_at IS NOT NULL"
    )
    deduplicated = first_per_key(
        valid_versions, [*keys, *order_by], LAST_LOADED
    ).selectExpr(*keys, *order_by, "status")
    lagged = with_previous(deduplicated, keys, order_by, "status", "from_status")
    changes = lagged.filter("status IS DISTINCT FROM from_status")
    transitions = with_previous(
        changes, keys, order_by, "version_at", "began_at"
    ).filter("from_status IS NOT NULL")
    duration_micros = micros_between("began_at", "version_at")
    return summarise(
        transitions,
        ["from_status", "status AS to_status"],
        transition_count="count(*)",
        transaction_count="count(DISTINCT transaction_id)",
        mean_seconds=f"avg({duration_micros}) / 1e6",
        max_seconds=f"max({duration_micros}) / 1e6",
    )


def arrival_lateness(raw: Tables) -> DataFrame:
    """Summarise the delay between event time and first load for transactions and events, per business date."""
    records = union_all(
        read_payload(
            raw.read(domain.raw_table),
            ["loaded_at", "id"],
            entity=f"'{domain.name}'",
            entity_id=text(domain.id_field),
            happened_at=timestamp(field),
        )
        for domain, field in BUSINESS_TIME_FIELDS.items()
    )
    first_loads = first_per_key(
        records.filter("entity_id IS NOT NULL"),
        ["entity", "entity_id"],
        ["loaded_at", "id"],
    )
    delays = project(
        first_loads.filter("happened_at IS NOT NULL"),
        "entity",
        "id",
        business_date="date(happened_at)",
        delay=micros_between("happened_at", "loaded_at"),
    )
    keys = ["entity", "business_date"]
    counts = {
        "record_count": "count(*)",
        "early_count": "count_if(delay < 0)",
        "over_hour_count": f"count_if(delay > {_MICROS_PER_HOUR})",
        "over_day_count": f"count_if(delay > {24 * _MICROS_PER_HOUR})",
    }
    daily_stats = summarise_with_median(
        delays, keys, "delay", "id", **counts, longest="max(delay)"
    )
    return project(
        daily_stats,
        *keys,
        *counts,
        median_delay_seconds="median / 1e6",
        max_delay_seconds="longest / 1e6",
    )

"""Approximate metrics from mergeable sketches. Each task shuffles a fixed-size sketch instead of its rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerloom.functions.payload import non_empty, read_payload
from ledgerloom.functions.sketches import distinct_sketch
from ledgerloom.functions.sql import comma_join
from ledgerloom.operators.frames import project, summarise

WINDOW_DAYS = (1, 7, 28)
QUANTILES = {"p50_amount": 0.5, "p90_amount": 0.9, "p99_amount": 0.99}

# A KLL sketch of this size has a rank error below 0.02% at 99% confidence.
_QUANTILE_SKETCH_SIZE = 16_384

# Tracking this many items bounds the count error at 0.1% of the rows. A 0.75% threshold therefore keeps every
# value with a frequency of at least 1% and none below 0.5%. Fewer than 200 values can meet the threshold.
_MAX_TRACKED_ITEMS = 4096
_HEAVY_HITTER_MIN_SHARE = 0.0075
_MAX_HEAVY_HITTERS = 200


def rolling_active_customers(events: DataFrame) -> DataFrame:
    """Estimate distinct customers in rolling windows ending on each day. Scans events once to build daily sketches."""
    daily_sketches = summarise(
        events.filter("event_timestamp IS NOT NULL"),
        ["date(event_timestamp) AS day"],
        events="count(*)",
        customers=distinct_sketch("customer_id"),
    )
    exploded = daily_sketches.selectExpr(
        "*", f"explode(sequence(0, {max(WINDOW_DAYS) - 1})) AS age"
    )
    window_aggs = {
        f"active_{days}d": f"hll_sketch_estimate(hll_union_agg(customers) FILTER (WHERE age < {days}))"
        for days in WINDOW_DAYS
    }
    return summarise(
        exploded,
        ["date_add(day, age) AS activity_date"],
        event_count="max(IF(age = 0, events, NULL))",
        **window_aggs,
    ).filter("event_count IS NOT NULL")


def amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate amount quantiles per currency and type. Sketching integer cents ensures each is an observed amount."""
    group_keys = ["currency", "transaction_type"]
    sketches = summarise(
        transactions.filter("amount IS NOT NULL"),
        group_keys,
        transaction_count="count(*)",
        min_amount="min(amount)",
        max_amount="max(amount)",
        cents=f"kll_sketch_agg_bigint(bigint(amount * 100), {_QUANTILE_SKETCH_SIZE})",
    )
    quantile_exprs = {
        name: f"CAST(kll_sketch_get_quantile_bigint(cents, {rank}d) * 0.01 AS decimal(18, 2))"
        for name, rank in QUANTILES.items()
    }
    return project(
        sketches,
        *group_keys,
        "transaction_count",
        "min_amount",
        **quantile_exprs,
        max_amount="max_amount",
    )


def find_heavy_hitters(raw_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Find the payload field values that account for roughly 1% or more of a raw table's rows."""
    field_values = read_payload(raw_df, **{field: non_empty(field) for field in fields})
    stack_args = comma_join(f"'{field}', {field}" for field in fields)
    top_k = summarise(
        field_values.selectExpr(
            f"stack({len(fields)}, {stack_args}) AS (field_name, key_value)"
        ).dropna(),
        ["field_name"],
        total_rows="count(*)",
        leaders=f"approx_top_k(key_value, {_MAX_HEAVY_HITTERS}, {_MAX_TRACKED_ITEMS})",
    )
    candidates = top_k.selectExpr(
        "field_name", "inline(leaders) AS (key_value, estimated_rows)", "total_rows"
    )
    return candidates.filter(
        f"estimated_rows >= {_HEAVY_HITTER_MIN_SHARE} * total_rows"
    )

"""Freshness checks for the raw tables."""

from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame

from ledgerloom.domains import DOMAINS, MERCHANTS
from ledgerloom.errors import CheckFailed
from ledgerloom.functions.sql import literal
from ledgerloom.functions.times import seconds_between
from ledgerloom.operators.frames import summarise, union_all
from ledgerloom.sources.tables import Tables


class FreshnessThresholds(NamedTuple):
    warn: timedelta
    error: timedelta


# Batches arrive every 20 minutes, but merchants change far less often.
FRESHNESS_THRESHOLDS = {
    **{
        domain: FreshnessThresholds(timedelta(minutes=15), timedelta(minutes=20))
        for domain in DOMAINS
    },
    MERCHANTS: FreshnessThresholds(timedelta(hours=12), timedelta(hours=24)),
}


def source_freshness(
    raw: Tables, now: datetime, loaded_until: datetime | None = None
) -> DataFrame:
    """Grade the age of each table's latest load as pass, warn or error. The 'all' row reports the worst status."""
    age = seconds_between("max(loaded_at)", literal(now))
    load_filter = f"loaded_at <= {literal(loaded_until)}" if loaded_until else "true"
    table_freshness = union_all(
        summarise(
            raw.read(domain.raw_table).filter(load_filter),
            names=f"array('{domain.raw_table}', 'all')",
            loaded_at="max(loaded_at)",
            severity=f"""CASE WHEN {age} <= {thresholds.warn.total_seconds()} THEN 1
                              WHEN {age} <= {thresholds.error.total_seconds()} THEN 2
                              ELSE 3 END""",
        )
        for domain, thresholds in FRESHNESS_THRESHOLDS.items()
    )
    return summarise(
        table_freshness.selectExpr("*", "explode(names) AS table_name"),
        ["table_name"],
        latest_loaded_at="max(loaded_at)",
        age_seconds=age,
        status="elt(max(severity), 'pass', 'warn', 'error')",
    )


def require_fresh(freshness: DataFrame) -> None:
    """Raise `CheckFailed` if any table in the freshness report has status 'error'."""
    stale = freshness.filter("status = 'error' AND table_name <> 'all'").collect()
    if stale:
        raise CheckFailed(
            f"stale sources: {', '.join(sorted(row.table_name for row in stale))}"
        )

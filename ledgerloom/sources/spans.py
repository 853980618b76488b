"""Column value ranges used for data skipping in reads and deletes."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerloom.functions.sql import as_utc, literal

Value = str | int | date | datetime


class Span(NamedTuple):
    """An inclusive range from `low` to `high`. None leaves that side unbounded. Null values never match."""

    column: str
    low: Value | None = None
    high: Value | None = None

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "Span | None":
        """Return the column's min/max range, or None if it has no non-null values."""
        (low,), (high,) = (
            df.selectExpr(f"min({column})", f"max({column})").toArrow().columns
        )
        return (
            cls(column, _to_range_bound(low), _to_range_bound(high))
            if low.is_valid
            else None
        )

    @property
    def condition(self) -> str:
        predicates = [
            f"{op} {literal(bound)}"
            for op, bound in ((">=", self.low), ("<=", self.high))
            if bound is not None
        ]
        return (
            "("
            + " AND ".join(
                f"{self.column} {predicate}"
                for predicate in predicates or ["IS NOT NULL"]
            )
            + ")"
        )

    def overlaps(self, column_ranges: Mapping[str, Sequence]) -> bool:
        """Return whether rows with these min/max statistics, serialized by `plain`, could fall within the span."""
        if self.column not in column_ranges:
            return True
        min_value, max_value = column_ranges[self.column]
        if min_value is None:
            return False
        return (self.low is None or max_value >= plain(self.low)) and (
            self.high is None or min_value <= plain(self.high)
        )


def filter_by_ranges(df: DataFrame, spans: Sequence[Span]) -> DataFrame:
    """Return the rows within any of the spans, or all rows if no spans are given."""
    return df.filter(" OR ".join(span.condition for span in spans)) if spans else df


def plain(value: Value | None) -> str | int | None:
    """Convert a value to a JSON-serializable form that preserves sort order."""
    if isinstance(value, datetime):
        return as_utc(value).isoformat(timespec="microseconds")
    return value.isoformat() if isinstance(value, date) else value


def _to_range_bound(value: pa.Scalar) -> Value | None:
    """Convert an Arrow scalar to a bound, or None (unbounded) if it is outside Python's datetime range."""
    try:
        return value.as_py()
    except (OverflowError, ValueError):
        return None

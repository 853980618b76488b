"""Date and timestamp parsing and arithmetic. The session time zone is UTC."""

from ledgerloom.functions.sql import matches

DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
TIMESTAMP_PATTERN = (
    DATE_PATTERN
    + r"(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?)?"
)

SLOT_MINUTES = 20


def parse_timestamp(expr: str) -> str:
    """Parse an ISO 8601 string as a timestamp, or null if invalid. A plain cast would also accept '2026' or 'T10:00'."""
    return (
        f"IF({matches(expr, TIMESTAMP_PATTERN)}, try_cast({expr} AS timestamp), NULL)"
    )


def parse_date(expr: str) -> str:
    """Parse a YYYY-MM-DD string as a date, or null if invalid."""
    return f"IF({matches(expr, DATE_PATTERN)}, try_cast({expr} AS date), NULL)"


def micros_between(start: str, end: str) -> str:
    return f"(unix_micros({end}) - unix_micros({start}))"


def seconds_between(start: str, end: str) -> str:
    return f"({micros_between(start, end)} / 1e6)"


def whole_days_between(start: str, end: str) -> str:
    """Count full 24-hour periods between two timestamps, truncating toward zero."""
    return f"int({micros_between(start, end)} DIV 86400000000)"


def whole_years_between(start: str, end: str) -> str:
    """Count full years between dates, truncating toward zero. In non-leap years, 29 February rolls over to 1 March."""

    def to_yyyymmdd(date_expr: str) -> str:
        return (
            f"(year({date_expr}) * 10000 + month({date_expr}) * 100 + day({date_expr}))"
        )

    return f"int(({to_yyyymmdd(end)} - {to_yyyymmdd(start)}) DIV 10000)"


def floor_to_second(timestamp: str) -> str:
    return f"timestamp_seconds(unix_seconds({timestamp}))"


def week_start(timestamp: str) -> str:
    """Return the Monday of the timestamp's week."""
    return f"trunc(date({timestamp}), 'WEEK')"


def slot_start(timestamp: str, minutes: int = SLOT_MINUTES) -> str:
    """Round the timestamp down to the start of its batch interval."""
    return f"timestamp_seconds(unix_seconds({timestamp}) - pmod(unix_seconds({timestamp}), {minutes * 60}))"


def batch_id_of(batch_start: str) -> str:
    return f"date_format({batch_start}, 'yyyyMMdd_HHmm')"

"""Safe SQL literals and common predicates."""

from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC, treating naive datetimes as already in UTC."""
    return (
        timestamp.replace(tzinfo=UTC)
        if timestamp.tzinfo is None
        else timestamp.astimezone(UTC)
    )


def literal(value: str | int | float | date | datetime | None) -> str:
    """Format a Python value as an escaped SQL literal. Use this for every caller-supplied value in an expression."""
    if value is None:
        return "NULL"
    if isinstance(value, datetime):
        return f"TIMESTAMP '{as_utc(value).isoformat()}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        # Escape ${name} because Spark applies variable substitution even inside quotes.
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
            + "'"
        )
    return repr(value)


def comma_join(expressions: Iterable[str]) -> str:
    return ", ".join(expressions)


def is_in(value: str, allowed: Iterable[str]) -> str:
    """Build an IN predicate. A null value yields null, except that an empty `allowed` always yields false."""
    in_list = comma_join(map(literal, allowed))
    return f"({value} IN ({in_list}))" if in_list else "false"


def outside(value: str, allowed: Iterable[str]) -> str:
    """Check that the value is null or not in `allowed`."""
    return f"({is_in(value, allowed)} IS NOT TRUE)"


def is_present(value: str) -> str:
    """Check that the value is neither null nor empty."""
    return f"(({value} <> '') IS TRUE)"


def matches(value: str, pattern: str) -> str:
    """Check that the entire string matches the regex. Unlike a $ anchor, this rejects a trailing newline."""
    anchored_pattern = literal(rf"\A(?:{pattern})\z")
    return f"({value} RLIKE {anchored_pattern})"


def case_when(value: str, cases: Mapping[str, str]) -> str:
    """Map the value to its expression in `cases`, or null if there is no match."""
    branches = " ".join(
        f"WHEN {literal(case)} THEN {result}" for case, result in cases.items()
    )
    return f"CASE {value} {branches} END"


def translate(value: str, mapping: Mapping[str, str]) -> str:
    """Map the value to its string in `mapping`, or null if there is no match."""
    return case_when(
        value, {key: literal(replacement) for key, replacement in mapping.items()}
    )


def struct(fields: Mapping[str, str]) -> str:
    return f"named_struct({comma_join(f'{literal(name)}, {value}' for name, value in fields.items())})"


def mean(value: str) -> str:
    """Average a decimal column as a double. Spark's avg would keep only six decimal places."""
    return f"try_divide(double(sum({value})), count({value}))"


def share(condition: str) -> str:
    """Compute the fraction of rows that meet the condition, or null if there are no rows."""
    return f"try_divide(count_if({condition}), count(*))"


def total(value: str, condition: str = "true") -> str:
    """Sum the value over rows that meet the condition, defaulting to 0."""
    return f"coalesce(sum({value}) FILTER (WHERE {condition}), 0)"

"""Extract typed fields from JSON payloads.

The extractors return expressions over `record`, the parsed payload, and `read_payload` evaluates them::

    read_payload(raw_df, email=lower_field("email"), created_at=timestamp("created_at"))

Given several fields, an extractor returns the first that is neither null nor missing. Values are not trimmed,
unparsable values become null, and duplicate keys resolve to their last occurrence.
"""

import re
import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerloom.functions.sql import comma_join, literal, matches, struct
from ledgerloom.functions.times import parse_date, parse_timestamp

IS_OBJECT = "(record IS NOT NULL)"

# Generated randomly per process to avoid collisions with payload content. Never appears in the output.
_NUMBER_SENTINEL = secrets.token_hex(8)

_FIELD_REF_PATTERN = re.compile(r"\brecord\.`?(\w+)")
_TEXT_REF_PATTERN = re.compile(r"\brecord\.(\w+)")
_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'broken')"
_NUMBER_PATTERN = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d{1,3})?"
_WHOLE_CENTS_PATTERN = r"-?\d+(?:\.\d{1,2})?"

# Matches JSON numbers that Spark may have reformatted via a double, and nested values that may contain them.
# Values are delimited by newlines.
_REFORMATTED_NUMBER_PATTERN = (
    r'\n(?=[-\d"\[{])(?:[\[{]|(?:0|-?\d++\.\d++(?:E-?\d++)?|"-?Infinity")\n)'
)
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)(-?\d[\d.eE+-]*+)'


def read_payload(
    rows: DataFrame, passthrough_columns: Sequence[str] = (), /, **columns: str
) -> DataFrame:
    """Parse the `payload` column once and select `columns`, followed by `passthrough_columns`.

    Only fields referenced by the expressions are extracted. All fields are null unless the payload is exactly one
    JSON object in valid UTF-8.
    """
    combined_sql = " ".join(columns.values())
    fields = list(dict.fromkeys([*_FIELD_REF_PATTERN.findall(combined_sql), "_seal"]))
    # Spark stops parsing after the first JSON value. To detect trailing content, wrap the payload in an array with a
    # sentinel as its second element. The array's key also includes the sentinel, so a payload can't redefine it.
    items_key = f"items_{_NUMBER_SENTINEL}"
    wrapped = f"""concat('{{"{items_key}":[', payload, ',{{"_seal":"{_NUMBER_SENTINEL}"}}]}}')"""
    parsed = f"from_json({wrapped}, '{items_key} array<{_build_schema(fields)}>, broken string', {_STRICT_JSON_OPTIONS})"
    is_valid = f"""it.broken IS NULL AND size(it.{items_key}) = 2 AND get(it.{items_key}, 1)._seal = '{_NUMBER_SENTINEL}'
                 AND is_valid_utf8(payload)"""
    extracted = _preserve_number_format(
        f"get(it.{items_key}, 0)",
        fields,
        list(dict.fromkeys(_TEXT_REF_PATTERN.findall(combined_sql))),
    )
    # Use explode to block predicate pushdown. With a plain projection, each filter would reparse the payload.
    record_expr = f"explode(transform(array({parsed}), it -> IF({is_valid}, {extracted}, NULL))) AS record"
    select_exprs = [f"{expression} AS {name}" for name, expression in columns.items()]
    return rows.selectExpr("*", record_expr).selectExpr(
        *select_exprs, *passthrough_columns
    )


def text(*fields: str) -> str:
    """Extract a string's content, or the JSON text of any other value, preserving number formatting."""
    return _first([f"record.{field}" for field in fields])


def non_empty(*fields: str) -> str:
    return f"IF({text(*fields)} = '', NULL, {text(*fields)})"


def lower_field(field: str) -> str:
    return f"lower({non_empty(field)})"


def upper_field(field: str) -> str:
    return f"upper({non_empty(field)})"


def timestamp(*fields: str) -> str:
    return parse_timestamp(_value(*fields))


def date(field: str) -> str:
    return parse_date(_value(field))


def boolean(field: str) -> str:
    return (
        f"CASE lower({_value(field)}) WHEN 'true' THEN true WHEN 'false' THEN false END"
    )


def number(field: str) -> str:
    """Parse a JSON number or numeric string as a double."""
    return f"IF({matches(_value(field), _NUMBER_PATTERN)}, try_cast({_value(field)} AS double), NULL)"


def decimal(field: str) -> str:
    """Parse a JSON number or numeric string as decimal(18, 2), rounding half away from zero.

    Spark converts fractional JSON numbers to strings via a double. That is exact for typical amounts; the
    rare very long or very large one is reparsed as VARIANT to avoid precision loss.
    """
    numeric_text = f"""CASE WHEN {matches(_value(field), _WHOLE_CENTS_PATTERN)} THEN {_value(field)}
                      WHEN {matches(_value(field), _NUMBER_PATTERN)} THEN string({_variant(field)}) END"""
    return f"try_cast({numeric_text} AS decimal(18, 2))"


def json_value(field: str) -> str:
    """Extract the field as JSON text. Only values that may be strings are reparsed, to restore their quotes."""
    string_field_pattern = literal(rf'"{field}"\s*:\s*"')
    escaped_letter_pattern = literal(r"\\u00[5-7]")
    return f"""CASE WHEN {_value(field)} IS NULL THEN NULL
                    WHEN payload RLIKE {string_field_pattern} OR payload RLIKE {escaped_letter_pattern}
                    THEN to_json({_variant(field)})
                    ELSE {_value(field)} END"""


def _variant(field: str) -> str:
    """Extract the field as VARIANT, preserving type and precision at several times the cost of the shared parse."""
    return f"try_variant_get(try_parse_json(payload), '$.{field}')"


def _value(*fields: str) -> str:
    """Like `text`, for extractors that don't need number formatting preserved. Backticks signal this to `read_payload`."""
    return _first([f"record.`{field}`" for field in fields])


def _first(expressions: Sequence[str]) -> str:
    return (
        expressions[0]
        if len(expressions) == 1
        else f"coalesce({comma_join(expressions)})"
    )


def _build_schema(fields: Sequence[str]) -> str:
    return f"struct<{comma_join(f'{field}: string' for field in fields)}>"


def _preserve_number_format(
    record_expr: str, fields: Sequence[str], text_fields: Sequence[str]
) -> str:
    """Undo Spark's reformatting of fractional numbers. The rare record with one in a text field is reparsed with every
    number wrapped in quotes and sentinels, which are then stripped."""
    if not text_fields:
        return record_expr
    joined_values = f"concat_ws('\\n', '', {comma_join(f'{record_expr}.{field}' for field in text_fields)}, '')"
    quoted = f"""regexp_replace(payload, {literal(_NEXT_NUMBER_PATTERN)}, '$1"<{_NUMBER_SENTINEL}>$2<{_NUMBER_SENTINEL}>"')"""
    wrapped_number_pattern = literal(
        f'"?<{_NUMBER_SENTINEL}>([^<]*)<{_NUMBER_SENTINEL}>"?'
    )
    restored = struct(
        {
            name: f"regexp_replace(again.{name}, {wrapped_number_pattern}, '$1')"
            for name in fields
        }
    )
    reparsed = f"transform(array(from_json({quoted}, '{_build_schema(fields)}')), again -> {restored})[0]"
    return f"IF({joined_values} RLIKE {literal(_REFORMATTED_NUMBER_PATTERN)}, {reparsed}, {record_expr})"

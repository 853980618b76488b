"""Canonical JSON: keys sorted by code point, no whitespace and only the escapes that JSON requires.

Equal records serialize identically regardless of input formatting, so the hash of the output can identify a record.
"""

import json
import sys
from collections.abc import Mapping
from json.encoder import encode_basestring

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr

from ledgerloom.functions.sql import literal, struct

# Spark's parser accepts 1000 levels of nesting, which would exceed Python's default recursion limit.
_RECURSION_LIMIT = 5000

# Control characters whose Unicode escape contains a hex letter, which Spark writes in uppercase.
_HEX_LETTER_ESCAPES = (0x0B, 0x0E, 0x0F, 0x1A, 0x1B, 0x1C, 0x1D, 0x1E, 0x1F)


def sorted_struct(fields: Mapping[str, str]) -> str:
    return struct(dict(sorted(fields.items())))


def json_object(fields: Mapping[str, str]) -> str:
    """Serialize an object with known keys as canonical JSON, omitting null fields."""
    json_expr = f"to_json({sorted_struct(fields)}, map('ignoreNullFields', 'true'))"
    backslash = literal("\\")
    escaped_backslash = literal("\\\\")
    # Mask escaped backslashes with NUL, which never occurs in JSON text, so they can't start a false match.
    normalized = f"replace(it, {escaped_backslash}, chr(0))"
    for code_point in _HEX_LETTER_ESCAPES:
        upper = literal(f"\\u{code_point:04X}")
        lower = literal(f"\\u{code_point:04x}")
        normalized = f"replace({normalized}, {upper}, {lower})"
    normalized = f"replace({normalized}, chr(0), {escaped_backslash})"
    return f"transform(array({json_expr}), it -> IF(contains(it, {backslash}), {normalized}, it))[0]"


def canonical_json(json_expr: str, changes: str = "string(NULL)") -> Column:
    """Canonicalize arbitrary JSON, preserving nulls and number formatting. Invalid JSON yields null.

    If `changes` is a JSON object, its fields are merged into the value, overriding existing ones.

    Runs as a Python Arrow UDF because the built-in VARIANT approach reformats numbers, sorts keys by
    UTF-16 code unit and is slower.
    """
    return arrow_udf(_canonicalize_batch, "string")(
        expr(f"binary({json_expr})"), expr(changes)
    )


def _canonicalize_batch(texts: pa.Array, changes: pa.Array) -> pa.Array:
    sys.setrecursionlimit(max(sys.getrecursionlimit(), _RECURSION_LIMIT))
    # Keep numbers unparsed, using bytes to distinguish them from strings.
    decode = json.JSONDecoder(parse_int=str.encode, parse_float=str.encode).decode

    def canonicalize(raw_json: bytes | None, overrides: str | None) -> bytes | None:
        try:
            value = decode((raw_json or b"").decode())
        except (ValueError, RecursionError):
            return None
        # Unpaired surrogates can't be encoded as UTF-8, so they stay escaped.
        return _write(value | decode(overrides) if overrides else value).encode(
            "utf-8", "backslashreplace"
        )

    return pa.array(
        map(canonicalize, texts.to_pylist(), changes.to_pylist()), pa.string()
    )


def _write(value: object) -> str:
    if isinstance(value, str):
        return encode_basestring(value)
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                [
                    f"{encode_basestring(key)}:{_write(value[key])}"
                    for key in sorted(value)
                ]
            )
            + "}"
        )
    if isinstance(value, bytes):
        return value.decode()
    if isinstance(value, list):
        return "[" + ",".join([_write(item) for item in value]) + "]"
    return "null" if value is None else str(value).lower()

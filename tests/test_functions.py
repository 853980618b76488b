"""Tests for JSON field parsing, canonical JSON and time arithmetic. The malformed payloads are synthetic."""

import json
from datetime import date
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.functions import payload, times
from ledgerloom.functions.canonical import canonical_json, json_object
from ledgerloom.functions.sql import literal
from ledgerloom.operators.frames import from_rows
from tests.support import parse_utc, canonical, get_final_plan, collect_sorted_rows

EDGE_CASE_TEXT = st.text(
    st.sampled_from("ab\"\\/u01F$'{} \n\x00\x0b\x1f\x7fé～\U0001f600"), max_size=8
)
JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | EDGE_CASE_TEXT,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(EDGE_CASE_TEXT, children, max_size=4),
    max_leaves=10,
)
FEW_LARGE_EXAMPLES = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)


def assert_parsed_values(spark, reader, expected: dict) -> None:
    payloads_df = from_rows(spark, [(text,) for text in expected], "payload string")
    assert (
        dict(
            collect_sorted_rows(
                payload.read_payload(payloads_df, source="payload", value=reader("f"))
            )
        )
        == expected
    )


def wrap_as_json_field(values: dict) -> dict:
    return {f'{{"f": {json_text}}}': value for json_text, value in values.items()}


def evaluate(spark, *expressions: str) -> tuple:
    return collect_sorted_rows(
        spark.range(1).selectExpr(
            *(f"{expr} AS c{i}" for i, expr in enumerate(expressions))
        )
    )[0]


def test_fields_are_null_unless_payload_is_a_single_json_object(spark):
    invalid_payloads = [
        "",
        "null",
        '"f"',
        '[{"f": "x"}]',
        '{"f": "x"',
        '{"f": "x",}',
        "{'f': 'x'}",
        '{"f": "x", "g": NaN}',
        '{"f": "x"} junk',
        '{"f": "x"}{"f": "y"}',
        '{"f": "x"}, {"f": "y"}',
        '{"f": "x"}}',
        '{"f": "x"}]}',
        '{"f": "x", "g": "raw\ttab"}',
        '{"f": "x\t, "g": 1}',
        '{"f": "x"}, {"_seal": "0"}]}',
        '{"g": 1}], "items": [{"f": "x"}',
        '{"g": 1}], "items": [{}, {"f": "x"}',
    ]
    assert_parsed_values(
        spark, payload.text, {**dict.fromkeys(invalid_payloads), ' \t{"f": "x"}\r': "x"}
    )


def test_field_lookup_is_top_level_case_sensitive_and_uses_last_duplicate_key(spark):
    expected = {
        '{"F": "x"}': None,
        '{"g": {"f": "x"}}': None,
        '{"f": "x", "f": "y"}': "y",
        '{"f": "x", "f": null}': None,
        '{"\\u0066": "x"}': "x",
        **wrap_as_json_field(
            {
                '""': "",
                '" x "': " x ",
                "12": "12",
                "true": "true",
                '[1, {"a": null}]': '[1,{"a":null}]',
            }
        ),
    }
    assert_parsed_values(spark, payload.text, expected)


def test_text_reader_preserves_number_formatting(spark):
    numbers = [
        "2.10",
        "12345678.5",
        "1e400",
        "-1E-7",
        "-0",
        "0.1000000000000000000001",
        '[1.50,"2.50",{"a":1e2}]',
    ]
    mixed_type_cases = {
        '{"g": "\\" 1.0 \\\\", "f": 3.00, "h": true}': "3.00",
        '{"f": "2.10", "g": 1.0}': "2.10",
    }
    assert_parsed_values(
        spark,
        payload.text,
        wrap_as_json_field({number: number for number in numbers}) | mixed_type_cases,
    )


def test_decimals_are_exact_and_round_half_away_from_zero(spark):
    parsable = {
        "12.5": "12.50",
        '"12.5"': "12.50",
        "1.005": "1.01",
        "-1.005": "-1.01",
        "1e2": "100",
        '".5"': "0.50",
        "0.00499999999999999999": "0",
        "9999999999999999.99": "9999999999999999.99",
        "1000000000000000.01": "1000000000000000.01",
    }
    unparsable = [
        '"n/a"',
        '""',
        '"1,50"',
        '"NaN"',
        "true",
        "[1]",
        "9999999999999999.995",
        "1e400",
    ]
    expected = {
        json_text: Decimal(value) for json_text, value in parsable.items()
    } | dict.fromkeys(unparsable)
    assert_parsed_values(spark, payload.decimal, wrap_as_json_field(expected))


def test_timestamps_are_iso_8601_and_utc_by_default(spark):
    expected = {
        '"2026-03-01T10:00:00"': parse_utc("2026-03-01 10:00"),
        '"2026-03-01T10:00:00.000001Z"': parse_utc("2026-03-01 10:00:00.000001"),
        '"2026-03-01T00:30:00+05:30"': parse_utc("2026-02-28 19:00"),
        '"2026-03-01"': parse_utc("2026-03-01"),
        **dict.fromkeys(
            [
                '"2026-02-30T00:00:00"',
                '"unknown"',
                '""',
                '"T10:00"',
                '"now"',
                "2026",
                "null",
            ]
        ),
    }
    assert_parsed_values(spark, payload.timestamp, wrap_as_json_field(expected))


def test_json_values_keep_their_type(spark):
    expected = {
        '"none"': '"none"',
        '"{}"': '"{}"',
        '{"f": "x"}': '{"f":"x"}',
        "[1]": "[1]",
        "3": "3",
        "null": None,
    }
    assert_parsed_values(
        spark,
        payload.json_value,
        {**wrap_as_json_field(expected), '{"\\u0066": "x"}': '"x"'},
    )


def test_filters_do_not_reparse_payload(spark):
    payloads_df = spark.range(3).selectExpr(
        "to_json(named_struct('a', id, 'b', id)) AS payload"
    )
    filtered_df = payload.read_payload(
        payloads_df, a=payload.text("a"), b=payload.number("b")
    ).filter("a <> '0' AND b < 2")
    assert get_final_plan(filtered_df).count("from_json(StructField(items") == 1


@FEW_LARGE_EXAMPLES
@given(st.lists(JSON_VALUES, min_size=20, max_size=30))
def test_canonical_json_normalizes_key_order_whitespace_and_escapes(spark, values):
    json_df = from_rows(
        spark,
        enumerate(json.dumps(value, indent=1) for value in values),
        "place int, text string",
    )
    assert collect_sorted_rows(json_df.select("place", canonical_json("text"))) == list(
        enumerate(map(canonical, values))
    )


def test_canonical_json_preserves_number_formatting_and_handles_edge_cases(spark):
    canonical_texts = [
        "[100.0,-0,1E+3,0.1234567890123456789012345678901234567890]",
        '"\\ud800"',
        "[" * 990 + "]" * 990,
    ]
    json_df = from_rows(
        spark, [(text,) for text in [*canonical_texts, None]], "text string"
    )
    assert all(
        before == after
        for before, after in collect_sorted_rows(
            json_df.select("text", canonical_json("text"))
        )
    )


@FEW_LARGE_EXAMPLES
@given(st.lists(EDGE_CASE_TEXT, min_size=40, max_size=60))
def test_json_object_produces_canonical_json(spark, texts):
    texts = [*texts, "\\u001F", "\\\x1f", "".join(map(chr, range(33)))]
    expr = json_object({"z": "text", "a": "1", "left_out": "string(NULL)"})
    result_df = from_rows(spark, enumerate(texts), "place int, text string").selectExpr(
        "place", f"{expr} AS json"
    )
    assert collect_sorted_rows(result_df) == [
        (i, canonical({"a": 1, "z": text})) for i, text in enumerate(texts)
    ]


def test_sql_literals_round_trip(spark):
    values = (
        "it's",
        "back\\slash\\",
        "${spark.app.name}",
        "100%_",
        "a\nb",
        parse_utc("2026-03-01 00:00:00.000001"),
        7,
    )
    assert evaluate(spark, *map(literal, values)) == values


def test_whole_years_between_increments_on_anniversary(spark):
    spans = [
        (date(2000, 2, 29), date(2026, 2, 28)),
        (date(2000, 2, 29), date(2026, 3, 1)),
        (date(2028, 3, 31), date(2026, 4, 1)),
        (date(2028, 4, 1), date(2026, 4, 1)),
    ]
    assert evaluate(
        spark, *(times.whole_years_between(*map(literal, span)) for span in spans)
    ) == (25, 26, -1, -2)


def test_whole_days_truncate_toward_zero_and_slots_are_floored(spark):
    noon = literal(parse_utc("2026-03-03 12:00"))
    earlier = literal(parse_utc("2026-03-01 14:00"))
    assert evaluate(
        spark,
        times.whole_days_between(noon, earlier),
        times.batch_id_of(
            times.slot_start(literal(parse_utc("2026-03-01 10:39:59.999999")))
        ),
        times.batch_id_of(
            times.slot_start(literal(parse_utc("1969-12-31 23:59:59.5")), minutes=60)
        ),
    ) == (-1, "20260301_1020", "19691231_2300")

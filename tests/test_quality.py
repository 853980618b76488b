"""Data quality tests and the quality gates built on them."""

import pytest

from ledgerloom.domains import ACCOUNTS, CUSTOMERS, DOMAINS, LEDGER_DOMAINS
from ledgerloom.errors import CheckFailed
from ledgerloom.operators.frames import from_rows
from ledgerloom.quality import data_tests, queries
from ledgerloom.quality.freshness import require_fresh, source_freshness
from ledgerloom.quality.integrity import require_valid_batch
from ledgerloom.quality.raw_reports import latest_entity_state
from ledgerloom.sources.tables import ParquetFolder
from tests.support import parse_utc, make_raw_row, collect_sorted_rows, write_tables


def test_data_tests_report_failure_counts_per_test_type(spark):
    child_rows = [
        ("a", "x"),
        ("a", "y"),
        ("a", "y"),
        ("", "x"),
        (None, None),
        (None, None),
    ]
    tables = {
        "child": from_rows(spark, child_rows, "name string, code string"),
        "parent": from_rows(spark, [("x",), ("x",), ("unused",)], "code string"),
    }
    tests = [
        *data_tests.key_tests("child", ["name"]),
        data_tests.unique("child", "name", "code"),
        data_tests.accepted_values("child", "name", ["b"]),
        data_tests.relationship("child", "code", "parent"),
        *data_tests.not_null("parent", "code"),
    ]
    assert collect_sorted_rows(data_tests.run_tests(spark, tables.get, tests)) == [
        ("child", "code", "relationship", 6, 2, 1, False),
        ("child", "name", "accepted_values", 6, 4, 2, False),
        ("child", "name", "not_null", 6, 2, 1, False),
        ("child", "name", "unique", 6, 1, 1, False),
        ("child", "name, code", "unique", 6, 2, 2, False),
        ("parent", "code", "not_null", 3, 0, 0, True),
    ]


def test_source_is_stale_only_when_freshness_threshold_is_exceeded(spark, tmp_path):
    tables = {
        domain.raw_table: [
            make_raw_row(domain, 1, {}, loaded_at=parse_utc("2026-04-01"))
        ]
        for domain in DOMAINS
    }
    raw = ParquetFolder(spark, write_tables(tmp_path, **tables))

    def get_statuses(check_time: str) -> tuple[str, str]:
        statuses = dict(
            collect_sorted_rows(
                source_freshness(raw, parse_utc(f"2026-04-01 {check_time}")),
                "table_name",
                "status",
            )
        )
        return statuses["all"], statuses["raw_merchants"]

    assert get_statuses("00:15") == ("pass", "pass")
    assert get_statuses("00:20") == ("warn", "pass")
    assert get_statuses("12:00:00.000001") == ("error", "warn")
    require_fresh(source_freshness(raw, parse_utc("2026-04-01 00:20")))
    with pytest.raises(CheckFailed, match="raw_accounts"):
        require_fresh(source_freshness(raw, parse_utc("2026-04-01 00:20:00.000001")))


def test_batch_validation_requires_parent_records_in_same_batch(spark, tmp_path):
    record = {"account_id": "A900001", "customer_id": "C00001"}
    tables = {
        domain.raw_table: [make_raw_row(domain, 1, record, batch_id="20260301_0000")]
        for domain in LEDGER_DOMAINS
    }
    tables["raw_accounts"].append(
        make_raw_row(ACCOUNTS, 2, record, batch_id="20260301_0020")
    )
    raw = ParquetFolder(spark, write_tables(tmp_path, **tables))
    require_valid_batch(raw, "20260301_0000")
    with pytest.raises(CheckFailed, match="no_customers"):
        require_valid_batch(raw, "20260301_0020")
    with pytest.raises(CheckFailed, match="isn't loaded"):
        require_valid_batch(raw, "20260301_0040")


def test_latest_entity_state_keeps_lexicographically_highest_ids(spark, tmp_path):
    customer_ids = ["C100000", "C99998", "C99999", "C99999", "X99999", "C99999\n"]
    rows = [
        make_raw_row(CUSTOMERS, row_id, {"customer_id": customer_id})
        for row_id, customer_id in enumerate(customer_ids)
    ]
    state_df = latest_entity_state(
        ParquetFolder(spark, write_tables(tmp_path, raw_customers=rows)), {CUSTOMERS: 2}
    )
    assert collect_sorted_rows(state_df, "entity_id", "row_id") == [
        ("C99998", 1),
        ("C99999", 3),
    ]

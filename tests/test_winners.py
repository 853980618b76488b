"""Incremental deduplication: merging newly loaded records into the stored latest and fallback versions."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame

from ledgerloom.domains import ACCOUNTS, TRANSACTIONS
from ledgerloom.models.graph import Models
from ledgerloom.plans.winners import LATEST_ACCOUNTS, LATEST_TRANSACTIONS
from ledgerloom.session import BROADCAST_SETTING
from ledgerloom.sources.tables import ParquetFolder
from tests.support import (
    LARGE_TABLE_SETTINGS,
    parse_utc,
    make_raw_row,
    recording_writes,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture
def sources(spark, tmp_path) -> ParquetFolder:
    """Create synthetic source records, one deliberately malformed. Every transaction row is duplicated."""

    def make_version(row_id, loaded_day, transaction_id, updated_day):
        record = {
            "transaction_id": transaction_id,
            "updated_at": updated_day and f"2026-02-{updated_day}T00:00:00Z",
        }
        return make_raw_row(
            TRANSACTIONS,
            row_id,
            record,
            loaded_at=loaded_day and parse_utc(f"2026-03-0{loaded_day}"),
        )

    versions = [
        make_version(1, 1, "overtaken", 10),
        make_version(2, 1, "followed by stale", 20),
        make_version(3, 2, "followed by stale", 15),
        make_version(4, 2, "", None),
        make_version(5, 2, None, 10),
        make_version(6, 3, "overtaken", 20),
        make_version(7, 3, "overtaken", 15),
        make_version(8, 4, "overtaken", None),
        make_version(9, 4, "followed by stale", 10),
        make_version(10, None, "no load time", 10),
        make_raw_row(
            TRANSACTIONS, 11, '{"transaction_id":', loaded_at=parse_utc("2026-03-04")
        ),
    ]
    accounts = [
        make_raw_row(
            ACCOUNTS, day, {"account_id": "A1"}, loaded_at=parse_utc(f"2026-03-0{day}")
        )
        for day in (1, 3)
    ]
    folder = write_tables(
        tmp_path / "sources", raw_transactions=versions * 2, raw_accounts=accounts
    )
    return ParquetFolder(spark, folder)


def count_column_shuffles(column: str, df: DataFrame) -> int:
    with redirect_stdout(io.StringIO()) as plan_output:
        df.explain("formatted")
    return len(re.findall(rf"\) Exchange\nInput .*\b{column}#", plan_output.getvalue()))


@pytest.mark.parametrize(
    ("winners", "tuning", "shuffles"),
    [
        (LATEST_ACCOUNTS, {}, 1),
        (LATEST_TRANSACTIONS, {}, 2),
        (LATEST_TRANSACTIONS, LARGE_TABLE_SETTINGS, 2),
    ],
)
def test_incremental_merge_reuses_ranking_shuffle(
    store, settings, sources, winners, tuning, shuffles
):
    settings({BROADCAST_SETTING: -1} | tuning)
    with store.transaction() as transaction:
        winners.catch_up(
            transaction, Models(sources, loaded_until=parse_utc("2026-03-02"))
        )
        with recording_writes() as written_dfs:
            winners.catch_up(transaction, Models(sources))
    assert sum(count_column_shuffles("currency", df) for df in written_dfs) == shuffles


@pytest.mark.parametrize("tuning", [{}, LARGE_TABLE_SETTINGS])
def test_keeps_one_latest_version_per_key_despite_duplicates_and_nulls(
    store, settings, sources, tuning
):
    def merge_and_collect_ids(loaded_until) -> list[list[int]]:
        with store.transaction() as transaction:
            LATEST_TRANSACTIONS.catch_up(
                transaction, Models(sources, loaded_until=loaded_until)
            )
        tables = LATEST_TRANSACTIONS.table, LATEST_TRANSACTIONS.runners_up
        return [
            [row_id for (row_id,) in collect_sorted_rows(store.read(table), "id")]
            for table in tables
        ]

    settings(tuning)
    assert merge_and_collect_ids(parse_utc("2026-02-01")) == [[], []]
    assert merge_and_collect_ids(parse_utc("2026-03-02")) == [[1, 2, 4], [3, 3]]
    for _ in range(2):
        assert merge_and_collect_ids(None) == [
            [2, 4, 6, 10],
            [3, 3, 8, 8, 9, 9, 10, 10],
        ]

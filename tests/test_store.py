"""Commits, upserts and deletes."""

from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame, DataFrameReader

from ledgerloom.errors import CommitConflict, InvalidRequest
from ledgerloom.operators.frames import from_rows
from ledgerloom.plans.maintenance import compact_tables
from ledgerloom.sources.spans import Span
from ledgerloom.sources.store import TableStore, Transaction
from tests.support import (
    LARGE_TABLE_SETTINGS,
    assert_results_equal,
    expecting_rows_written,
    get_final_plan,
    collect_sorted_rows,
    stopping_before_commit,
)

KEY_VALUE_SCHEMA = "key int, value string"


def append(store: TableStore, table: str, *batches: list[tuple]) -> None:
    with store.transaction() as transaction:
        for rows in batches:
            transaction.append(
                table, from_rows(store.spark, rows, KEY_VALUE_SCHEMA).coalesce(1)
            )


def upsert(
    store: TableStore, rows: list[tuple], schema: str = KEY_VALUE_SCHEMA
) -> None:
    with store.transaction() as transaction:
        transaction.upsert("pairs", from_rows(store.spark, rows, schema), ["key"])


def test_multi_table_changes_are_atomic_and_visible_only_after_commit(store):
    append(store, "first", [(1, "old")])
    previous_version = store.current()
    with store.transaction() as transaction:
        transaction.truncate("first")
        transaction.append(
            "second", from_rows(store.spark, [(2, "new")], KEY_VALUE_SCHEMA)
        )
        assert store.current().names() == ["first"]
        assert collect_sorted_rows(store.read("first")) == [(1, "old")]
    assert (collect_sorted_rows(store.read("first")), store.read("first").columns) == (
        [],
        ["key", "value"],
    )
    assert collect_sorted_rows(store.read("second")) == [(2, "new")]
    assert collect_sorted_rows(previous_version.read("first")) == [(1, "old")]


def test_readers_see_latest_commit(store):
    for commit_count in range(1, 19):
        with store.transaction() as transaction:
            transaction.marks["commits"] = transaction.marks.get("commits", 0) + 1
        assert store.current().marks == {"commits": commit_count}


def test_failure_before_commit_leaves_table_unchanged(store):
    append(store, "pairs", [(1, "old")])
    with stopping_before_commit():
        upsert(store, [(1, "new")])
    assert collect_sorted_rows(store.read("pairs")) == [(1, "old")]


def test_concurrent_transactions_on_different_tables_both_commit(store):
    append(store, "dropped", [(0, "old")])
    with store.transaction() as slow_txn:
        slow_txn.create_if_missing("slow", KEY_VALUE_SCHEMA)
        slow_txn.drop("dropped")
        slow_txn.marks["slow"] = 1
        append(store, "fast", [(1, "a")])
        with store.transaction() as fast_txn:
            fast_txn.marks["fast"] = 2
    assert (store.current().names(), store.current().marks) == (
        ["fast", "slow"],
        {"slow": 1, "fast": 2},
    )


@pytest.mark.parametrize(
    "rely_on",
    [
        lambda slow_txn: slow_txn.read("pairs"),
        lambda slow_txn: slow_txn.truncate("pairs"),
        lambda slow_txn: slow_txn.drop("pairs"),
        lambda slow_txn: slow_txn.marks.update(count=1),
    ],
)
def test_concurrent_change_to_dependency_raises_commit_conflict(store, rely_on):
    append(store, "pairs", [(1, "old")])
    with pytest.raises(CommitConflict), store.transaction() as slow_txn:
        slow_txn.create_if_missing("slow", KEY_VALUE_SCHEMA)
        rely_on(slow_txn)
        with store.transaction() as fast_txn:
            fast_txn.upsert(
                "pairs", from_rows(store.spark, [(1, "new")], KEY_VALUE_SCHEMA), ["key"]
            )
            fast_txn.marks["count"] = 1
    assert collect_sorted_rows(store.read("pairs")) == [(1, "new")]
    with pytest.raises(InvalidRequest):
        store.read("slow")


@pytest.mark.parametrize("compaction_is_slower", [False, True])
def test_concurrent_compaction_and_upsert_do_not_conflict(store, compaction_is_slower):
    upsert(store, [(1, "a"), (2, "a")])
    upsert(store, [(1, "b"), (2, "b")])
    operations = [
        lambda transaction: transaction.upsert(
            "pairs", from_rows(store.spark, [(2, "c")], KEY_VALUE_SCHEMA), ["key"]
        ),
        lambda transaction: transaction.compact("pairs"),
    ]
    with store.transaction() as slow_txn, store.transaction() as fast_txn:
        operations[compaction_is_slower](slow_txn)
        operations[not compaction_is_slower](fast_txn)
    upsert(store, [(3, "d")])
    assert collect_sorted_rows(store.read("pairs")) == [(1, "b"), (2, "c"), (3, "d")]
    assert len(store.current().parts("pairs")) == 3


def test_upsert_replaces_all_matching_rows_including_null_keys(store):
    append(store, "pairs", [(1, "a"), (1, "b"), (2, "c")], [(None, "d"), (3, "e")])
    upsert(store, [(1, "new"), (None, "new"), (4, "new")])
    assert collect_sorted_rows(store.read("pairs")) == [
        (None, "new"),
        (1, "new"),
        (2, "c"),
        (3, "e"),
        (4, "new"),
    ]


def test_read_joins_only_key_columns_of_latest_upsert(store, settings):
    settings(LARGE_TABLE_SETTINGS | {"spark.sql.maxMetadataStringLength": 2000})
    upsert(store, [(1, "old"), (2, "old")])
    upsert(store, [(2, "new"), (3, "new")])
    _, latest_part = (Path(part).name for part in store.current().parts("pairs"))
    join_plan_lines = (
        get_final_plan(store.read("pairs")).partition("Join")[2].splitlines()
    )
    assert ["value#" in line for line in join_plan_lines if latest_part in line] == [
        False
    ]
    assert collect_sorted_rows(store.read("pairs")) == [
        (1, "old"),
        (2, "new"),
        (3, "new"),
    ]


def test_null_and_duplicate_keys_are_preserved_across_later_and_empty_upserts(
    store, settings
):
    settings(LARGE_TABLE_SETTINGS)
    batches = [
        [
            ("a", 1, None),
            ("a", 1, None),
            ("a", None, None),
            ("a", None, ""),
            ("a", 2, "x"),
        ],
        [("b", None, None), ("b", None, None), ("b", 2, "x")],
        [(None, 2, "x"), ("c", 2, "x")],
        [],
    ]
    expected = []
    for rows in batches:
        with store.transaction() as transaction:
            updates_df = from_rows(
                store.spark, rows, "value string, key int, kind string"
            )
            transaction.upsert("pairs", updates_df, ["kind", "key"])
        expected = [
            old for old in expected if old[1:] not in {new[1:] for new in rows}
        ] + rows
        assert_results_equal(
            store.read("pairs"),
            from_rows(store.spark, expected, updates_df.schema.toDDL()),
        )


def test_upsert_of_sparse_keys_writes_only_changed_rows(store, tmp_path):
    with store.transaction() as transaction:
        transaction.replace(
            "pairs",
            store.spark.range(0, 2000, 1, 20).selectExpr(
                "int(id) AS key", "'old' AS value"
            ),
        )
    expected = dict.fromkeys(range(2000), "old")
    for step in (100, 150):
        changes = dict.fromkeys(range(0, 2000, step), f"new {step}")
        with expecting_rows_written(tmp_path, len(changes)):
            upsert(store, list(changes.items()))
        expected |= changes
    assert collect_sorted_rows(store.read("pairs")) == list(expected.items())
    assert list(store.unused_paths()) == []

    compact_tables(store)
    assert collect_sorted_rows(store.read("pairs")) == list(expected.items())
    assert len(list(store.unused_paths())) == 3


def test_rows_replaced_by_upsert_do_not_reappear(store):
    upsert(store, [(1, "old"), (2, "old")])
    upsert(store, [(1, "new"), (2, "newer")])
    with store.transaction() as transaction:
        assert transaction.delete("pairs", "value IN ('old', 'new')") == 1
    upsert(store, [(2, "newest")])
    append(store, "pairs", [(2, "added")])
    assert collect_sorted_rows(store.read("pairs")) == [(2, "added"), (2, "newest")]


def test_re_adding_dropped_column_does_not_restore_old_values(store):
    upsert(store, [(1, "secret")])
    upsert(store, [(2, 20)], "key int, size int")
    assert collect_sorted_rows(store.read("pairs")) == [(1, None), (2, 20)]
    upsert(store, [(3, 30, "c")], "key int, size int, value string")
    assert collect_sorted_rows(store.read("pairs")) == [
        (1, None, None),
        (2, 20, None),
        (3, 30, "c"),
    ]


def test_delete_keeps_null_predicate_rows_and_rewrites_only_partially_matched_files(
    store,
):
    append(
        store,
        "pairs",
        [(1, "a"), (2, "b")],
        [(3, "c"), (7, "d"), (None, "e")],
        [(8, "f")],
    )
    _, _, unmatched_part = store.current().parts("pairs")
    with store.transaction() as transaction:
        assert transaction.delete("pairs", "key < 5") == 3
    assert collect_sorted_rows(store.read("pairs")) == [(None, "e"), (7, "d"), (8, "f")]
    assert unmatched_part in store.current().parts("pairs")
    assert len(store.current().parts("pairs")) == 2


def test_supports_partition_dates_outside_python_date_range(store):
    df = store.spark.range(2).selectExpr(
        "id", "IF(id = 0, DATE '0000-01-01', DATE '2026-03-01') AS dt"
    )
    with store.transaction() as transaction:
        transaction.append("raw_accounts", df)
    assert store.read("raw_accounts", Span.of(df, "dt")).count() == 2
    assert (
        len(store.read("raw_accounts", Span.of(df.filter("id = 1"), "dt")).inputFiles())
        == 1
    )


def test_compaction_uses_one_task_per_date_partition_without_sorting(
    store, monkeypatch
):
    df = store.spark.range(0, 90, 1, 3).selectExpr(
        "id", "date_add(DATE '2026-03-01', int(nullif(id % 3, 2))) AS dt"
    )
    with store.transaction() as transaction:
        transaction.append("raw_merchants", df)
    written_dfs = []
    original_write = Transaction._write
    monkeypatch.setattr(
        Transaction,
        "_write",
        lambda *args: written_dfs.append(args[2]) or original_write(*args),
    )
    compact_tables(store)
    (compacted_df,) = written_dfs
    assert "Sort" not in get_final_plan(compacted_df)
    tasks_df = compacted_df.selectExpr("spark_partition_id() AS task", "dt").distinct()
    assert collect_sorted_rows(tasks_df, "task") == [(0,), (1,), (2,)]
    assert_results_equal(store.read("raw_merchants"), df)


@pytest.fixture
def odd_loads(store) -> DataFrame:
    """Append three batches across three date partitions (one null), with duplicate IDs and partly or all-null batch IDs."""
    df = store.spark.range(36).selectExpr(
        "id DIV 6 AS id",
        "date_add(DATE '2026-03-01', int(nullif(id % 3, 2))) AS dt",
        "IF(id < 12 OR id % 3 = 1, NULL, 'batch ' || (id DIV 12)) AS batch_id",
        "timestamp_seconds(nullif(id, 35)) AS loaded_at",
    )
    with store.transaction() as transaction:
        for batch_index in range(3):
            transaction.append(
                "raw_merchants",
                df.filter(f"id DIV 2 = {batch_index}").repartitionByRange(2, "id"),
            )
    return df


def test_compaction_records_partition_stats_without_reading_output(store, odd_loads):
    with patch.object(
        DataFrameReader, "parquet", autospec=True, side_effect=DataFrameReader.parquet
    ) as read_spy:
        compact_tables(store)
    assert read_spy.call_count == 1
    assert_results_equal(store.read("raw_merchants"), odd_loads)

    with store.transaction() as transaction:
        transaction.replace("raw_accounts", odd_loads)
    expected_stats = {
        Path(path).name: part["extents"]
        for path, part in transaction.parts("raw_accounts").items()
    }
    compacted_parts = transaction.parts("raw_merchants")
    assert {
        Path(path).name: part["extents"] for path, part in compacted_parts.items()
    } == expected_stats
    for path, part in compacted_parts.items():
        (file,) = store.folder.entries(path)
        assert (part["files"], part["bytes"]) == (1, file.size)


def test_range_reads_return_all_matching_rows_after_delete_and_compaction(
    store, odd_loads
):
    with store.transaction() as transaction:
        transaction.delete("raw_merchants", "id = 5")
    compact_tables(store)
    assert len(store.read("raw_merchants").inputFiles()) == 3
    for span in (
        Span("id", 4),
        Span("id", 5),
        Span("id", high=0),
        Span("batch_id", "batch 2"),
        Span("loaded_at"),
    ):
        assert_results_equal(
            store.read("raw_merchants", span),
            odd_loads.filter(f"id <> 5 AND {span.condition}"),
        )


def test_compaction_preserves_rows_and_leaves_old_parts_unreferenced(store):
    append(store, "pairs", [(1, "a")], [(1, "a")], [(2, "b")])
    old_parts = {Path(part).name for part in store.current().parts("pairs")}
    compact_tables(store)
    assert collect_sorted_rows(store.read("pairs")) == [(1, "a"), (1, "a"), (2, "b")]
    assert len(store.read("pairs").inputFiles()) == 1
    assert {Path(path).name for path in store.unused_paths()} == old_parts

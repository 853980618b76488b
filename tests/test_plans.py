"""Table maintenance job guarantees: idempotency, failure recovery, refreshes and dry runs."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from ledgerloom.domains import ACCOUNTS, CUSTOMERS, DOMAINS, TRANSACTIONS
from ledgerloom.models.graph import Models
from ledgerloom.models.transactions import transaction_facts
from ledgerloom.plans import cycles, maintenance, marts, snapshots
from ledgerloom.plans.incremental import INCREMENTAL_TRANSACTIONS, run_incremental
from ledgerloom.plans.warehouse import WarehouseModels, build_warehouse, refresh_tables
from ledgerloom.sources.landing import LandingFolder
from ledgerloom.sources.store import TableStore
from ledgerloom.sources.tables import ParquetFolder
from tests.support import (
    assert_results_equal,
    parse_utc,
    expecting_rows_written,
    write_landing_objects,
    make_raw_row,
    count_folder_readers,
    recording_writes,
    collect_sorted_rows,
    make_valid_batch,
    stopping_before_commit,
    stopping_between_renames,
    unreadable,
    write_tables,
)

RAW_TABLES = [domain.raw_table for domain in DOMAINS]


@pytest.fixture
def late_account(spark, tmp_path) -> ParquetFolder:
    """Transaction 'waiting' loads on March 1; its account arrives on March 3, after the watermark has advanced."""

    def make_row(domain, row_id, day, **record):
        record = {
            "customer_id": "C00001",
            "updated_at": f"2026-03-0{day}T00:00:00Z",
            "amount": 5,
            **record,
        }
        return make_raw_row(
            domain, row_id, record, loaded_at=parse_utc(f"2026-03-0{day}")
        )

    folder = write_tables(
        tmp_path / "sources",
        raw_customers=[
            make_row(CUSTOMERS, 1, 1, kyc_status="pending"),
            make_row(CUSTOMERS, 2, 3, kyc_status="approved"),
        ],
        raw_accounts=[
            make_row(ACCOUNTS, 1, 1, account_id="known"),
            make_row(ACCOUNTS, 2, 3, account_id="late"),
        ],
        raw_transactions=[
            make_row(
                TRANSACTIONS,
                1,
                1,
                transaction_id="waiting",
                account_id="late",
                status="completed",
            ),
            make_row(
                TRANSACTIONS,
                2,
                2,
                transaction_id="settling",
                account_id="known",
                status="pending",
            ),
            make_row(
                TRANSACTIONS,
                3,
                3,
                transaction_id="settling",
                account_id="known",
                status="completed",
            ),
        ],
    )
    return ParquetFolder(spark, folder)


def collect_store_tables(store: TableStore) -> dict[str, list[tuple]]:
    version = store.current()
    return {name: collect_sorted_rows(version.read(name)) for name in version.names()}


def test_only_full_refresh_recovers_transaction_with_late_arriving_account(
    store, late_account
):
    def get_statuses():
        return dict(
            collect_sorted_rows(
                store.read(INCREMENTAL_TRANSACTIONS),
                "transaction_id",
                "transaction_status",
            )
        )

    run_incremental(
        Models(late_account, loaded_until=parse_utc("2026-03-02")), store, enrich=False
    )
    with stopping_before_commit():
        run_incremental(Models(late_account), store, enrich=False)
    assert get_statuses() == {"settling": "pending"}
    run_incremental(Models(late_account), store, enrich=False)
    assert get_statuses() == {"settling": "completed"}
    run_incremental(Models(late_account), store, enrich=False, full_refresh=True)
    assert get_statuses() == {"settling": "completed", "waiting": "completed"}


def test_refresh_after_retention_promotes_stale_version_without_parsing_old_rows(
    spark, store, tmp_path
):
    def make_row(domain, row_id, day, **record):
        record = {"customer_id": "C1", "account_id": "A1", **record}
        return make_raw_row(
            domain,
            row_id,
            record,
            batch_id=f"202603{day:02}_0000",
            loaded_at=parse_utc(f"2026-03-{day:02}"),
        )

    def make_version(row_id, loaded_day, transaction_id, updated_day):
        return make_row(
            TRANSACTIONS,
            row_id,
            loaded_day,
            transaction_id=transaction_id,
            updated_at=f"2026-02-{updated_day}T00:00:00Z",
        )

    versions = [
        (1, 1, "t", 20),
        (2, 1, "gone", 20),
        (3, 2, "t", 15),
        (4, 4, "t", 10),
        (5, 6, "young", 10),
    ]
    tables = {
        "raw_customers": [make_row(CUSTOMERS, 1, 1)],
        "raw_accounts": [make_row(ACCOUNTS, 1, 1)],
    }
    source_dir = write_tables(
        tmp_path / "sources",
        raw_transactions=[make_version(*args) for args in versions],
        **tables,
    )
    raw_store = TableStore(spark, str(tmp_path / "raw"))
    maintenance.adopt_tables(ParquetFolder(spark, source_dir), raw_store, RAW_TABLES)
    run_incremental(
        Models(raw_store.current(), loaded_until=parse_utc("2026-03-02")),
        store,
        enrich=False,
    )
    run_incremental(Models(raw_store.current()), store, enrich=False)

    for today, expected_day in ((9, 2), (10, 4)):
        maintenance.apply_retention(raw_store, parse_utc(f"2026-03-{today:02}"))
        with unreadable(
            tmp_path.glob("raw/raw_transactions/*/part_day=2026-03-0[1-4]/*.parquet")
        ):
            staged_df = refresh_tables(
                raw_store.current(), store, ["stg_transactions"], full_refresh=False
            ).stg_transactions
            assert [
                (transaction_id, dt.day)
                for transaction_id, dt in collect_sorted_rows(
                    staged_df, "transaction_id", "dt"
                )
            ] == [
                ("t", expected_day),
                ("young", 6),
            ]
        assert_results_equal(staged_df, Models(raw_store.current()).stg_transactions)


def test_scd2_merge_writes_only_new_and_closed_versions(spark, store, tmp_path):
    def merge_snapshot(updated_seconds_expr: str) -> None:
        current_df = spark.range(0, 2000, 1, 20).selectExpr(
            "id", f"timestamp_seconds({updated_seconds_expr}) AS updated_at"
        )
        with store.transaction() as transaction:
            snapshots.merge_scd2_history(transaction, "history", current_df, "id")

    merge_snapshot("0")
    for second in (1, 2):
        with expecting_rows_written(tmp_path, 40):
            merge_snapshot(f"IF(id % 100 = 0, {second}, 0)")
    intervals_df = (
        store.read("history")
        .filter("id < 2")
        .selectExpr("id", "second(valid_from)", "second(valid_to)")
    )
    assert collect_sorted_rows(intervals_df) == [
        (0, 0, 1),
        (0, 1, 2),
        (0, 2, None),
        (1, 0, None),
    ]


def test_incremental_table_schema_evolves_with_model(store, late_account):
    def make_model(column: str):
        return lambda staged_df: transaction_facts(staged_df).select(
            "transaction_id", "loaded_at", column
        )

    run_incremental(
        Models(late_account), store, enrich=False, model=make_model("amount")
    )
    run_incremental(
        Models(late_account),
        store,
        enrich=False,
        model=make_model("transaction_status"),
    )
    result_df = store.read(INCREMENTAL_TRANSACTIONS).drop("loaded_at")
    assert collect_sorted_rows(result_df) == [
        ("settling", "completed"),
        ("waiting", None),
    ]


def test_landing_files_are_published_as_plain_parquet_marts(spark, store, tmp_path):
    raw_store = TableStore.copy_of(
        ParquetFolder(spark, write_tables(tmp_path / "sources")), ["reference_codes"]
    )
    mart_names = ["transaction_details", "daily_finance_kpis"]

    def publish() -> dict[str, str]:
        return marts.publish_marts(
            WarehouseModels(raw_store.current(), store.current()),
            str(tmp_path / "marts"),
            mart_names,
        )

    def load_batch(batch_id: str) -> cycles.FinanceRun:
        landing = LandingFolder(
            spark,
            write_landing_objects(
                tmp_path / "landing",
                make_valid_batch(batch_id) | {"stray.jsonl": ["{}"]},
            ),
        )
        return cycles.landing_to_finance(landing, raw_store, store)

    first_run = load_batch("20260401_0000")
    assert collect_sorted_rows(first_run.figures) == [
        (date(2026, 4, 1), "EUR", 1, 1, 0, 0, Decimal("12.50"), 12.5, 1.0)
    ]
    assert collect_sorted_rows(first_run.refused) == [
        ("stray.jsonl", "line 1: bad_key")
    ]
    mart_paths = publish()
    assert [
        pq.read_table(tmp_path / "marts" / name).num_rows for name in mart_names
    ] == [1, 1]

    load_batch("20260402_0000")
    with stopping_between_renames():
        publish()
    assert publish() == mart_paths
    assert [
        pq.read_table(tmp_path / "marts" / name).num_rows for name in mart_names
    ] == [2, 2]
    assert_results_equal(
        spark.newSession().read.parquet(mart_paths[mart_names[1]]),
        store.read(mart_names[1]),
    )


def test_empty_marts_are_published_with_schema(spark, empty_bank, tmp_path):
    models = Models(ParquetFolder(spark, empty_bank))
    for name, folder in marts.publish_marts(models, str(tmp_path / "marts")).items():
        published_df = spark.read.parquet(folder)
        assert (published_df.dtypes, published_df.count()) == (
            models.get(name).dtypes,
            0,
        )


def test_compaction_respects_date_range_and_is_idempotent(spark, store, tmp_path):
    df = spark.range(60).selectExpr(
        "id", "date_add(DATE '2026-03-01', int(nullif(id % 3, 2))) AS dt"
    )
    with store.transaction() as transaction:
        for batch_index in range(4):
            transaction.append(
                "raw_merchants", df.filter(f"id DIV 15 = {batch_index}").coalesce(1)
            )

    def count_files_per_partition() -> list[int]:
        partitions = [
            Path(file).parent.name for file in store.read("raw_merchants").inputFiles()
        ]
        return [partitions.count(partition) for partition in sorted(set(partitions))]

    partition_bytes = store.current().size_of("raw_merchants") // 3
    maintenance.compact_tables(
        store, target_bytes=partition_bytes * 2 // 3, last_day=date(2026, 3, 1)
    )
    assert count_files_per_partition()[0] <= 2 and count_files_per_partition()[1:] == [
        4,
        4,
    ]
    with stopping_before_commit():
        maintenance.compact_tables(store)
    maintenance.compact_tables(store)
    assert count_files_per_partition() == [1, 1, 1]
    with expecting_rows_written(tmp_path, 0):
        maintenance.compact_tables(store)
    assert_results_equal(store.read("raw_merchants"), df)


def test_evening_cycle_is_idempotent(spark, store, late_account):
    cycles.run_evening_cycle(late_account, store, parse_utc("2026-03-02"))
    cycles.run_evening_cycle(late_account, store, parse_utc("2026-03-03"))
    tables_before_rerun = collect_store_tables(store)
    cycles.run_evening_cycle(late_account, store, parse_utc("2026-03-03"))
    assert collect_store_tables(store) == tables_before_rerun

    assert len(tables_before_rerun[cycles.FRESHNESS_HISTORY]) == 14
    assert collect_sorted_rows(
        store.read(snapshots.CUSTOMER_HISTORY), "valid_from", "valid_to", "kyc_status"
    ) == [
        (parse_utc("2026-03-01"), parse_utc("2026-03-03"), "pending"),
        (parse_utc("2026-03-03"), None, "approved"),
    ]
    assert len(tables_before_rerun[snapshots.TRANSACTION_HISTORY]) == 3
    assert collect_sorted_rows(
        spark.table("daily_transaction_metrics"), "completed_transaction_volume"
    ) == [(Decimal(5),)]


def test_evening_cycle_stages_each_ledger_table_once(
    spark, store, late_account, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "ledgerloom.session.shared_folder", lambda spark: tmp_path / "scratch"
    )
    with recording_writes() as written_dfs:
        results_df = cycles.run_evening_cycle(late_account, store)
    for latest_table in ("latest_customers", "latest_accounts", "latest_transactions"):
        assert count_folder_readers(latest_table, written_dfs) == 1

    assert list((tmp_path / "scratch").iterdir()) == []
    assert (
        collect_sorted_rows(
            results_df.filter("model = 'stg_transactions'"), "rows_tested", "passed"
        )
        == [(2, True)] * 2
    )
    assert [len(spark.table(name).collect()) for name in cycles.FINANCE_MARTS] == [
        1,
        1,
        1,
        0,
        2,
    ]

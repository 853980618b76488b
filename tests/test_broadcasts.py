"""Tests that tables that scale with the bank's data are not broadcast, however small their estimated size."""

import io
from contextlib import redirect_stdout
from dataclasses import replace
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from ledgerloom.models.graph import open_models
from ledgerloom.operators.frames import derive
from ledgerloom.plans import audits, incremental, snapshots
from ledgerloom.plans.warehouse import WarehouseModels
from ledgerloom.plans.winners import LATEST_TRANSACTIONS
from ledgerloom.sources.store import TableStore


@pytest.fixture(scope="module")
def warehouse(spark, empty_bank, tmp_path_factory) -> WarehouseModels:
    """Build a warehouse of synthetic tables with about 2 MB in each string column."""
    models = open_models(spark, empty_bank)
    store = TableStore(spark, str(tmp_path_factory.mktemp("store")))

    def make_synthetic_df(model: str) -> DataFrame:
        columns = models.get(model).dtypes
        return spark.range(60_000).selectExpr(
            *(
                f"CAST({'uuid()' if dtype == 'string' else 'NULL'} AS {dtype}) AS {name}"
                for name, dtype in columns
            )
        )

    with store.transaction() as transaction:
        for name in ("stg_customers", "stg_accounts", "snapshot_transactions"):
            transaction.replace(name, make_synthetic_df(name))
        transaction.replace(
            incremental.INCREMENTAL_TRANSACTIONS, make_synthetic_df("transaction_facts")
        )
        enriched_df = make_synthetic_df("transactions_enriched")
        for df in (enriched_df.limit(1), enriched_df):
            transaction.upsert(
                incremental.ENRICHED_TRANSACTIONS, df, ["transaction_id"]
            )
    return WarehouseModels(models.sources, store.current())


@pytest.fixture(scope="module")
def versions(spark, tmp_path_factory) -> DataFrame:
    """Build synthetic record versions with 2 MB of keys, which Spark underestimates due to the many null columns."""
    path = str(tmp_path_factory.mktemp("versions") / "rows")
    timestamp_columns = (
        f"timestamp_seconds(0) AS {name}"
        for name in ("version_at", "updated_at", "loaded_at")
    )
    null_columns = (
        f"string(NULL) AS {name}"
        for name in ("batch_id", *(f"field_{i}" for i in range(30)))
    )
    columns = (
        "id",
        "md5(string(id)) AS transaction_id",
        "date(NULL) AS dt",
        *timestamp_columns,
        *null_columns,
    )
    spark.range(60_000).selectExpr(*columns).write.parquet(path)
    return spark.read.parquet(path)


def find_broadcast_joins(df: DataFrame, join_key: str) -> list[str]:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    joins = [
        line for line in stdout.getvalue().splitlines() if f"Join [{join_key}#" in line
    ]
    assert joins
    return [join for join in joins if "Broadcast" in join]


def test_finance_kpis_do_not_broadcast_upserted_keys(warehouse):
    assert not find_broadcast_joins(warehouse.daily_finance_kpis, "_key")


def test_lineage_counts_do_not_broadcast_accounts(warehouse):
    assert not find_broadcast_joins(
        audits.lineage_counts(warehouse, warehouse.stored), "account_id"
    )


def test_scd2_merge_does_not_broadcast_transactions(warehouse):
    history_df = warehouse.snapshot_transactions
    transaction = Mock(**{"read.return_value": history_df})
    snapshots.merge_scd2_history(
        transaction,
        "history",
        history_df.drop("valid_from", "valid_to"),
        "transaction_id",
    )
    assert not find_broadcast_joins(
        transaction.upsert.call_args.args[1], "transaction_id"
    )


def test_enrichment_does_not_broadcast_accounts_or_customers(warehouse, monkeypatch):
    monkeypatch.setattr(incremental, "advance", lambda transaction, table, df: df)
    enriched_df = incremental.update_enriched_transactions(warehouse.stored, warehouse)
    assert not find_broadcast_joins(enriched_df, "account_id") + find_broadcast_joins(
        enriched_df, "customer_id"
    )


def test_mart_does_not_broadcast_customers(warehouse):
    assert not find_broadcast_joins(warehouse.customer_account_summary, "customer_id")


def test_drift_audit_does_not_broadcast_upserted_keys(warehouse, spark, empty_bank):
    refreshed_df = open_models(spark, empty_bank).transactions_enriched
    assert not find_broadcast_joins(
        audits.drift(warehouse.transactions_enriched, refreshed_df), "_key"
    )


def test_deduplication_does_not_broadcast_latest_records(
    spark, versions, store, empty_bank
):
    latest_records = replace(
        LATEST_TRANSACTIONS,
        parse=lambda raw_df: versions,
        stage=lambda latest_df, models: latest_df,
    )
    with store.transaction() as transaction:
        transaction.upsert = Mock(wraps=transaction.upsert)
        latest_records.catch_up(transaction, open_models(spark, empty_bank))
    upserts_by_table = dict(call.args[:2] for call in transaction.upsert.call_args_list)
    assert store.read(latest_records.table).count() == 60_000
    assert not find_broadcast_joins(
        upserts_by_table[latest_records.runners_up], "transaction_id"
    )


def test_scd2_merge_does_not_broadcast_open_versions(versions, store, monkeypatch):
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, path):
        written_dfs.append(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    with store.transaction() as transaction:
        for _ in range(2):
            history_df = snapshots.merge_scd2_history(
                transaction, "history", versions, "transaction_id"
            )
    assert history_df.count() == 60_000
    assert not find_broadcast_joins(written_dfs[1], "transaction_id")


@pytest.mark.parametrize(("changed", "is_broadcast"), [(100, True), (60_000, False)])
def test_keys_are_broadcast_only_for_small_upserts(
    versions, store, changed, is_broadcast
):
    with store.transaction() as transaction:
        for df in (versions, versions.filter(f"id < {changed}")):
            transaction.upsert("table", df, ["transaction_id"])
    assert store.read("table").count() == 60_000
    assert bool(find_broadcast_joins(store.read("table"), "_key")) == is_broadcast


def test_scd2_merge_does_not_broadcast_large_updates_when_closing_versions(
    versions, store
):
    with store.transaction() as transaction:
        transaction.upsert = Mock(wraps=transaction.upsert)
        for current_df in (
            versions,
            derive(versions, updated_at="timestamp_seconds(1)"),
        ):
            history_df = snapshots.merge_scd2_history(
                transaction, "history", current_df, "transaction_id"
            )
    assert history_df.filter("valid_to IS NOT NULL").count() == 60_000
    assert not find_broadcast_joins(
        transaction.upsert.call_args.args[1], "transaction_id"
    )


def test_latest_record_merge_does_not_broadcast_stored_ranks(versions, store):
    with store.transaction() as transaction:
        transaction.upsert = Mock(wraps=transaction.upsert)
        for incoming_df in (
            versions,
            derive(versions, version_at="timestamp_seconds(id % 2)"),
        ):
            newer_df = LATEST_TRANSACTIONS.merge(transaction, incoming_df)
    assert newer_df.count() == 30_000
    assert not find_broadcast_joins(
        transaction.upsert.call_args.args[1], "transaction_id"
    )

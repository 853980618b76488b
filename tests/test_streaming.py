"""Streaming results must match batch results, given out-of-order rows in three micro-batches with restarts in between."""

import json
import random
from unittest.mock import patch

import pytest
from ledgerloom.delivery.sync import SYNC_LOG, Delivery
from ledgerloom.domains import CUSTOMERS
from ledgerloom.models.customers import dim_customer_history
from ledgerloom.sources.files import Folder
from ledgerloom.sources.landing import LandingFolder
from ledgerloom.sources.schemas import SOURCE_SCHEMAS
from ledgerloom.sources.tables import ParquetFolder
from ledgerloom.streaming import ingest, queries
from ledgerloom.streaming.sink import StoreSink
from tests.support import (
    assert_results_equal,
    write_landing_objects,
    object_key,
    read_table,
    collect_sorted_rows,
    run_spec,
    stopping_before_commit,
    write_table,
)

ORIGINAL_PUBLISH_TEXT = Folder.publish_text


def commit_and_stop(folder: Folder, name: str, text: str) -> bool:
    ORIGINAL_PUBLISH_TEXT(folder, name, text)
    raise RuntimeError("stopped by the test")


@pytest.fixture
def run_roughly(spark, dirty_bank, tmp_path, settings):
    """Return a runner that fails the second micro-batch twice: before the store commit, then before Spark records it."""
    settings({"spark.sql.shuffle.partitions": 2})

    def run_with_failures(table, start_query):
        rows = read_table(dirty_bank, table)
        random.Random(5).shuffle(rows)

        def resume_stream(num_files: int) -> None:
            for file_index in range(num_files):
                if not (
                    path := tmp_path
                    / "arriving"
                    / f"{table}.parquet"
                    / f"{file_index}.parquet"
                ).exists():
                    write_table(path, table, rows[file_index::3])
            start_query(
                ParquetFolder(spark, str(tmp_path / "arriving")).stream(
                    table, files_per_batch=1
                )
            ).awaitTermination()

        resume_stream(1)
        with stopping_before_commit():
            resume_stream(2)
        with patch.object(Folder, "publish_text", commit_and_stop), pytest.raises(
            Exception, match="by the test"
        ):
            resume_stream(2)
        resume_stream(3)

    return run_with_failures


def assert_matches_spec(result_df, name: str, folder: str) -> None:
    expected = run_spec(name, folder)
    assert_results_equal(result_df.selectExpr(*expected.column_names), expected)


def test_ingests_files_incrementally_and_replays_with_new_checkpoint(
    spark, store, tmp_path
):
    first_key, second_key = (
        object_key(CUSTOMERS, batch_id)
        for batch_id in ("20260401_0000", "20260401_0020")
    )
    landing = LandingFolder(
        spark,
        write_landing_objects(
            tmp_path / "landing",
            {first_key: [{"customer_id": "C00001"}, "", "made up"]},
        ),
    )
    ingest.ingest_files(landing, StoreSink(store)).awaitTermination()
    write_landing_objects(
        tmp_path / "landing", {second_key: [{"customer_id": "C00002"}]}
    )
    ingest.ingest_files(landing, StoreSink(store)).awaitTermination()
    assert collect_sorted_rows(ingest.get_ingest_totals(store.current())) == [
        (first_key, 1, 0, 1, 1),
        (second_key, 1, 0, 0, 0),
    ]

    replay_query = ingest.ingest_files(landing, StoreSink(store), "replay")
    replay_query.awaitTermination()
    assert store.current().marks[f"stream:replay:{replay_query.id}"] == 0
    assert collect_sorted_rows(store.read("raw_customers"), "customer_id") == [
        ("C00001",),
        ("C00002",),
    ]
    assert collect_sorted_rows(store.read(ingest.QUARANTINE_TABLE)) == [
        (first_key, 3, "made up", "bad_json")
    ]


@pytest.mark.parametrize(
    "query",
    [query for name, query in vars(queries).items() if name.startswith("stream_")],
)
def test_stream_over_empty_folder_returns_empty_table(spark, tmp_path, query):
    for name in SOURCE_SCHEMAS:
        (tmp_path / f"{name}.parquet").mkdir()
    assert query(spark, str(tmp_path)).isEmpty()


def test_micro_batch_does_not_rewrite_existing_files(spark, store, tmp_path):
    with store.transaction() as transaction:
        transaction.replace(
            "raw_accounts",
            spark.range(60).selectExpr("id", "date_from_unix_date(int(id)) AS dt"),
        )
    original_parts = store.current().parts("raw_accounts")
    landing_dir = write_landing_objects(
        tmp_path / "landing",
        {object_key(CUSTOMERS, "20260401_0000"): [{"customer_id": "C00001"}]},
    )
    ingest.ingest_files(
        LandingFolder(spark, landing_dir), StoreSink(store)
    ).awaitTermination()
    assert (
        len(original_parts) == 60
        and store.current().parts("raw_accounts") == original_parts
    )

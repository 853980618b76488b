"""Tests for the CLI commands, invoked as a scheduler would call them."""

import pytest

from ledgerloom import cli
from ledgerloom.sources.store import TableStore
from tests.support import (
    write_landing_objects,
    read_table,
    collect_sorted_rows,
    make_valid_batch,
)

BATCH = {"dt": "2026-04-01", "batch_id": "20260401_0000"}


@pytest.fixture
def run(spark):
    def run_command(name: str, /, *flags: str, **options: object) -> int:
        return cli.main(
            [
                name,
                *flags,
                *(
                    f"--{key.replace('_', '-')}={value}"
                    for key, value in options.items()
                ),
            ]
        )

    return run_command


@pytest.mark.thorough
def test_remaining_commands_run_end_to_end(spark, run, dirty_bank, tmp_path):
    paths = {name: tmp_path / name for name in ("landing", "raw", "warehouse")}
    ingest_options = {"landing": paths["landing"], "raw": paths["raw"]}
    store_options = {"raw": paths["raw"], "warehouse": paths["warehouse"]}
    outbox_options = {"outbox": (tmp_path / "outbox").as_uri(), "start": "2026-03-01"}
    sync_options = {
        "raw": paths["raw"],
        "delivery": tmp_path / "delivery",
        **outbox_options,
    }
    commands = {
        "adopt-tables": {"source": dirty_bank, "store": paths["raw"]},
        "publish-lines": {"source": dirty_bank, "landing": paths["landing"]},
        "list-files": {"landing": paths["landing"], "prefix": "accounts/"},
        "ingest-object": {**ingest_options, "domain": "merchants"},
        "ingest-customers": ingest_options,
        "ingest-folder": {**ingest_options, "domain": "accounts"},
        "reload-batch": {
            **ingest_options,
            "dt": "2026-04-08",
            "batch_id": "20260408_0600",
        },
        "landing-to-finance": paths,
        "advance": {**store_options, "until": "2026-03-10"},
        "snapshot": store_options,
        "evening": store_options,
        "build": store_options,
        "sync-events": {**sync_options, "batch_size": 5},
        "sync-backlog": sync_options,
        "retry-events": sync_options,
        "publish-marts": {**store_options, "location": tmp_path / "marts"},
        "reconcile-landing": ingest_options,
        "repair-duplicates": {"raw": paths["raw"]},
        "withdraw": {"raw": paths["raw"], "dt": "2026-03-20"},
        "stream": {"job": "finance", "source": dirty_bank, "store": tmp_path / "live"},
        "migrate": {"raw": paths["raw"], "domain": "merchants"},
        "retention": {"raw": paths["raw"]},
        "keep-batch": {"raw": paths["raw"], "batch_id": "20260408_0600"},
        "compact": {"store": paths["raw"]},
        "reset": paths,
    }
    assert {
        name: run(name, **options) for name, options in commands.items()
    } == dict.fromkeys(commands, 0)
    assert run("check-data", **store_options) == 1
    exit_codes = [
        run("correct-accounts", *flags, landing=paths["landing"])
        for flags in ([], ["--replace"], [])
    ]
    assert exit_codes == [2, 0, 0]
    assert set(
        collect_sorted_rows(
            TableStore(spark, str(sync_options["delivery"])).read("sync_log"),
            "sync_status",
        )
    ) == {("success",)}


def test_lookup_load_and_streaming_ingest_populate_new_store(run, store, tmp_path):
    header = "code_value,parent_code,code_label,code_group,tier_rank,is_paid,is_success,is_terminal,is_active"
    csv = write_landing_objects(
        tmp_path / "csv", {"plan_tier.csv": [header, "free,,Starter,,1,false,,,true"]}
    )
    landing = write_landing_objects(
        tmp_path / "landing", make_valid_batch(BATCH["batch_id"])
    )
    assert run("load-lookups", csv=csv, raw=store.folder.uri) == 0
    assert run("stream-landing", landing=landing, raw=store.folder.uri) == 0
    assert collect_sorted_rows(store.read("lookup_plan_tier"), "code_label") == [
        ("Starter",)
    ]
    assert collect_sorted_rows(store.read("raw_transactions"), "batch_id") == [
        (BATCH["batch_id"],)
    ]


def test_listed_query_writes_parquet_output(spark, run, sample_bank, tmp_path, capsys):
    assert run("list-queries") == 0
    assert "max_id_numbers" in capsys.readouterr().out
    assert (
        run(
            "query",
            name="max_id_numbers",
            source=sample_bank,
            output=tmp_path / "result",
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 3


def test_list_files_parquet_output_is_not_truncated(spark, run, tmp_path):
    landing = write_landing_objects(
        tmp_path / "landing",
        {f"notes/{i}.jsonl": [] for i in range(cli.MAX_DISPLAY_ROWS + 5)},
    )
    assert run("list-files", landing=landing, output=tmp_path / "listing") == 0
    assert (
        spark.read.parquet(str(tmp_path / "listing")).count()
        == cli.MAX_DISPLAY_ROWS + 5
    )


def test_rejects_invalid_arguments(run, sample_bank, tmp_path):
    assert run("query", name="open_models", source=sample_bank) == 2
    assert run("ingest-batch", landing=tmp_path, raw=tmp_path, dt="2026-04-01") == 2

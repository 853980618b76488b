"""Tests for the loaders on small landing zones. All records and malformed lines are synthetic."""

import json
import os
import uuid
from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from ledgerloom.domains import ACCOUNTS, CUSTOMERS, DOMAINS, MERCHANTS, TRANSACTIONS
from ledgerloom.errors import InvalidRequest
from ledgerloom.functions.payload import text
from ledgerloom.ingest import loaders, publish, queries, triage, validation
from ledgerloom.ingest.code_lists import load_code_lists
from ledgerloom.operators.frames import from_rows
from ledgerloom.plans import maintenance
from ledgerloom.quality.data_tests import TEST_RESULTS
from ledgerloom.sources.landing import Batch, LandingFolder, add_line_numbers
from ledgerloom.sources.tables import ParquetFolder
from ledgerloom.streaming import ingest as streaming
from ledgerloom.streaming.sink import StoreSink
from tests.support import (
    parse_utc,
    canonical,
    write_landing_objects,
    object_key,
    make_raw_row,
    collect_sorted_rows,
    make_valid_batch,
    run_spec,
    stopping_before_commit,
    stopping_between_renames,
    unreadable,
    write_tables,
)

FIRST = "20260401_0000"
SECOND = "20260402_0000"
THIRD = "20260403_0000"


def make_batch(batch_id: str) -> Batch:
    return Batch(date.fromisoformat(batch_id[:8]), batch_id)


@pytest.fixture
def landing_of(spark, tmp_path):
    return lambda objects: LandingFolder(
        spark,
        write_landing_objects(tmp_path / "landing {1}", objects),
        "s3://test-landing",
    )


def test_line_numbers_are_preserved_across_file_splits(settings, landing_of):
    settings(
        {"spark.sql.files.maxPartitionBytes": 500, "spark.sql.files.openCostInBytes": 1}
    )
    numbers = [str(number) for number in range(1, 2001)]
    first_part, second_part = (
        f"parts/part-0000{task_id}-{uuid.uuid4()}-c000.txt" for task_id in range(2)
    )
    landing = landing_of(
        {
            "one file": numbers,
            first_part: numbers[:30],
            second_part: numbers[30:],
            "empty": [],
        }
    )
    lines_df = add_line_numbers(landing.lines())
    non_empty_rows = collect_sorted_rows(
        lines_df.filter("line_text <> ''"), "object_key", "line_number", "line_text"
    )
    assert non_empty_rows == [
        (key, int(line), line) for key in ("one file", "parts") for line in numbers
    ]
    assert collect_sorted_rows(
        lines_df.filter("object_key = 'empty'"), "line_text"
    ) == [("",)]
    line_ids = [
        line_id
        for *_, line_id in collect_sorted_rows(
            lines_df, "object_key", "line_number", "line_id"
        )
    ]
    assert line_ids == list(range(1, len(line_ids) + 1))


def test_ingest_folder_deduplicates_records_and_rejects_entire_invalid_objects(
    store, landing_of
):
    record = {"customer_id": "C00001", "city": "Mølzor"}
    valid_key = object_key(CUSTOMERS, FIRST)
    invalid_key = object_key(CUSTOMERS, SECOND)
    landing = landing_of(
        {
            valid_key: [record, "", canonical(record)],
            invalid_key: [
                {"customer_id": "C00002"},
                " ",
                {"customer_id": "2"},
                '{"customer_id": ',
            ],
            object_key(ACCOUNTS, FIRST): [{"account_id": "A900001"}],
        }
    )
    first_load = loaders.ingest_folder(
        store, landing, CUSTOMERS, parse_utc("2026-04-05")
    )
    assert collect_sorted_rows(first_load.refused) == [
        (invalid_key, "line 3: bad_customer_id")
    ]
    id_columns = {"raw_customer_id": "C00001", "customer_id": "C00001"}
    expected = make_raw_row(
        CUSTOMERS,
        1,
        record,
        batch_id=FIRST,
        loaded_at=parse_utc("2026-04-05"),
        **id_columns,
    )
    assert store.read("raw_customers").toArrow().to_pylist() == [expected]
    assert store.read("raw_accounts").isEmpty()

    second_load = loaders.ingest_folder(
        store, landing_of({valid_key: [record, {"customer_id": "C00003"}]})
    )
    assert collect_sorted_rows(second_load.appended, "raw_id") == [
        ("A900001",),
        ("C00003",),
    ]
    assert [
        customer_id
        for _, customer_id in collect_sorted_rows(
            store.read("raw_customers"), "id", "customer_id"
        )
    ] == ["C00001", "C00003"]
    log_df = store.read(loaders.INGESTION_LOG).filter(
        f"source_object_key = '{valid_key}' AND started_at < finished_at"
    )
    assert collect_sorted_rows(
        log_df, "rows_read", "rows_inserted", "rows_skipped"
    ) == [(2, 1, 1), (2, 1, 1)]


def test_row_ids_follow_line_id_order_across_full_bigint_range(spark, store, tmp_path):
    line_ids = {"C00001": -(2**63), "C00002": 0, "C00003": 2**63 - 1}
    lines = [
        {
            "line_id": line_id,
            "object_key": object_key(CUSTOMERS, FIRST),
            "line_text": canonical({"customer_id": customer_id}),
        }
        for customer_id, line_id in line_ids.items()
    ]
    source = ParquetFolder(
        spark, write_tables(tmp_path / "source", landing_lines=lines)
    )
    streaming.ingest_lines(
        source.stream("landing_lines"), StoreSink(store), "s3://test-landing"
    ).awaitTermination()
    assert collect_sorted_rows(
        store.read("raw_customers"), "id", "customer_id"
    ) == list(enumerate(line_ids, start=1))


def test_batch_ingestion_is_atomic_across_all_six_tables(store, landing_of):
    objects = (
        make_valid_batch(FIRST) | make_valid_batch(SECOND) | make_valid_batch(THIRD)
    )
    landing = landing_of(
        objects
        | {object_key(MERCHANTS, SECOND): [], object_key(TRANSACTIONS, THIRD): ["[]"]}
    )
    with stopping_before_commit():
        loaders.ingest_batches(store, landing, make_batch(FIRST))
    assert store.current().names() == []

    report_df = loaders.ingest_batches(store, landing)
    assert Counter(
        collect_sorted_rows(report_df, "batch_id", "status", "rows_inserted")
    ) == {
        (FIRST, "loaded", 1): 6,
        (SECOND, "incomplete", 0): 6,
        (THIRD, "invalid", 0): 6,
    }
    for domain in DOMAINS:
        assert collect_sorted_rows(store.read(domain.raw_table), "batch_id") == [
            (FIRST,)
        ]
    assert collect_sorted_rows(store.read(loaders.BATCH_INTEGRITY)) == [
        (FIRST, *[1] * 6, *[0] * 9)
    ]


def test_missing_batch_or_invalid_batch_id_raises(store, landing_of):
    with pytest.raises(InvalidRequest, match="nothing has landed"):
        loaders.ingest_batches(
            store, landing_of(make_valid_batch(FIRST)), make_batch(SECOND)
        )
    with pytest.raises(InvalidRequest):
        Batch(date(2026, 4, 1), "*")


def test_reload_replaces_only_the_target_batch(store, landing_of):
    old_rows = [(1, FIRST), (2, FIRST), (3, SECOND), (4, None)]
    schema = (
        "id bigint, batch_id string, source_object_key string, raw_record_hash string"
    )
    with store.transaction() as transaction:
        transaction.replace(
            "raw_customers",
            from_rows(store.spark, [(*row, "", "") for row in old_rows], schema),
        )
    report_df = loaders.reload_batches(
        store,
        landing_of(make_valid_batch(FIRST) | make_valid_batch(SECOND)),
        make_batch(FIRST),
    )
    assert collect_sorted_rows(
        report_df.filter("table_name = 'raw_customers'").drop("table_name")
    ) == [(FIRST, 2, 1, True)]
    assert collect_sorted_rows(store.read("raw_customers"), "id", "batch_id") == [
        (3, SECOND),
        (4, None),
        (5, FIRST),
    ]
    assert store.read("raw_customers").columns == [
        "id",
        "batch_id",
        "source_object_key",
        "raw_record_hash",
    ]


def test_single_batch_operations_prune_partitions_even_after_compaction(
    store, landing_of, tmp_path
):
    batch_ids = (FIRST, "20260401_0020", SECOND, THIRD)
    objects = {
        key: lines
        for batch_id in batch_ids
        for key, lines in make_valid_batch(batch_id).items()
    }
    # This record's dt differs from the date in its object key, and it is partitioned by its own dt.
    objects[object_key(TRANSACTIONS, THIRD)].append(
        {"transaction_id": "stray", "dt": "2026-04-02"}
    )
    landing = landing_of(objects)
    for batch_id in batch_ids:
        loaders.ingest_batches(store, landing, make_batch(batch_id))
    maintenance.compact_tables(store)
    assert len(store.read("raw_transactions").inputFiles()) == 3

    with unreadable(tmp_path.rglob("part_day=2026-04-01/*.parquet")):
        rerun_report_df = loaders.ingest_batches(store, landing, make_batch(THIRD))
        assert collect_sorted_rows(rerun_report_df, "rows_inserted") == [(0,)] * 6
        reload_report_df = loaders.reload_batches(store, landing, make_batch(THIRD))
        assert collect_sorted_rows(reload_report_df, "rows_before", "rows_after") == [
            (1, 1)
        ] * 5 + [(2, 2)]
        assert (
            collect_sorted_rows(
                maintenance.withdraw(store, day=date(2026, 4, 2)), "rows_deleted"
            )
            == [(1,)] * 6
        )
        assert (
            collect_sorted_rows(
                maintenance.withdraw(store, batch_id=SECOND), "rows_deleted"
            )
            == [(0,)] * 6
        )
    assert collect_sorted_rows(store.read("raw_accounts"), "batch_id") == [
        (FIRST,),
        ("20260401_0020",),
        (THIRD,),
    ]


@pytest.mark.parametrize(
    "line",
    [
        b'{"customer_id":"C00002","city":"M\xfcnchen"}',
        b'{"a":1}],"items":[{"customer_id":"C00002"}',
    ],
)
def test_malformed_line_does_not_abort_batch_or_streaming_ingestion(
    store, landing_of, tmp_path, line
):
    valid_key = object_key(CUSTOMERS, FIRST)
    invalid_key = object_key(CUSTOMERS, SECOND)
    landing = landing_of({valid_key: [{"customer_id": "C00001"}], invalid_key: []})
    (tmp_path / "landing {1}" / invalid_key).write_bytes(
        b'{"customer_id":"C00003"}\n' + line
    )
    assert collect_sorted_rows(loaders.ingest_folder(store, landing).refused) == [
        (invalid_key, "line 2: bad_json")
    ]
    assert collect_sorted_rows(store.read("raw_customers"), "customer_id") == [
        ("C00001",)
    ]

    streaming.ingest_files(landing, StoreSink(store)).awaitTermination()
    assert collect_sorted_rows(store.read(streaming.QUARANTINE_TABLE)) == [
        (invalid_key, 2, line.decode(errors="replace"), "bad_json")
    ]
    assert collect_sorted_rows(store.read("raw_customers"), "customer_id") == [
        ("C00001",),
        ("C00003",),
    ]


def test_latest_object_is_listed_and_selected_even_when_empty(
    store, landing_of, tmp_path
):
    older_key = object_key(CUSTOMERS, FIRST)
    latest_key = object_key(CUSTOMERS, SECOND)
    landing = landing_of({older_key: [{"customer_id": "C00001"}], latest_key: []})
    os.utime(tmp_path / "landing {1}" / older_key, (1000, 1000))
    assert collect_sorted_rows(landing.files("customers/"), "key", "size_bytes") == [
        (older_key, 26),
        (latest_key, 0),
    ]
    report_df = loaders.ingest_objects(store, landing, {CUSTOMERS: loaders.LATEST})
    assert collect_sorted_rows(report_df, "object_key", "rows_read", "table_rows") == [
        (latest_key, 0, 0)
    ]


def test_objects_with_nonstandard_keys_are_loaded_or_logged(store, landing_of):
    keys = [
        f"customers/{folder}/customers.jsonl"
        for folder in (".old", "2026-04-01T10:00", "_legacy", "legacy")
    ]
    escaped_key = "customers/escaped=a%2F%2Fb%2Fcustomers.jsonl"
    landing = landing_of(
        dict.fromkeys(
            [*keys, escaped_key, "customers/_notes.jsonl"], [{"id": "C00001"}]
        )
    )
    keys = sorted([*keys, "customers/a//b/customers.jsonl"])
    log_df = loaders.ingest_customers(store, landing)
    assert collect_sorted_rows(log_df, "source_object_key", "rows_inserted") == [
        (key, 1) for key in keys
    ]
    all_keys = [(key,) for key in sorted([*keys, "customers/_notes.jsonl"])]
    assert collect_sorted_rows(landing.files(), "object_key") == all_keys
    assert (
        collect_sorted_rows(
            loaders.ingest_folder(store, landing).refused, "source_object_key"
        )
        == all_keys
    )


def test_latest_object_is_selected_by_modification_time(store, landing_of, tmp_path):
    landing = landing_of(
        make_valid_batch(FIRST)
        | make_valid_batch(SECOND)
        | {"customers/notes.jsonl": ["{}"]}
    )
    for age, key in enumerate(
        [
            "customers/notes.jsonl",
            object_key(CUSTOMERS, FIRST),
            object_key(CUSTOMERS, SECOND),
        ]
    ):
        os.utime(tmp_path / "landing {1}" / key, (1000 - age, 1000 - age))
    report_df = loaders.ingest_objects(
        store,
        landing,
        {CUSTOMERS: loaders.LATEST, ACCOUNTS: object_key(ACCOUNTS, FIRST)},
    )
    assert collect_sorted_rows(report_df, "domain", "batch_id", "table_rows") == [
        ("accounts", FIRST, 1),
        ("customers", FIRST, 1),
    ]
    assert collect_sorted_rows(store.read(loaders.BATCH_VERDICTS)) == [
        (FIRST, "no_transactions", 0)
    ]


@pytest.mark.parametrize(
    "key",
    [
        "customers/customers.jsonl",
        "customers/dt=2026-02-30/batch_id=20260230_0000/customers.jsonl",
        object_key(ACCOUNTS, FIRST),
        object_key(CUSTOMERS, THIRD),
    ],
)
def test_rejects_invalid_wrong_domain_or_missing_object_key(store, landing_of, key):
    with pytest.raises(InvalidRequest):
        loaders.ingest_objects(
            store, landing_of(make_valid_batch(FIRST)), {CUSTOMERS: key}
        )


def test_ingest_customers_supports_legacy_id_fields(store, landing_of):
    landing = landing_of(
        {
            "customers/by hand/customers.jsonl": [
                {"id": "C00001"},
                {"customer_uuid": "C00002"},
                {},
            ]
        }
    )
    log_df = loaders.ingest_customers(store, landing)
    assert collect_sorted_rows(
        log_df, "batch_id", "status", "rows_inserted", "customers_inserted"
    ) == [(None, "success", 3, 2)]
    assert collect_sorted_rows(store.read("raw_customers"), "customer_id") == [
        (None,),
        ("C00001",),
        ("C00002",),
    ]


def test_validation_reports_count_mismatches_and_missing_objects(store, landing_of):
    landing = landing_of(make_valid_batch(FIRST))
    validation.validate_batches(
        store, landing, make_batch(FIRST), expected_customers=1, expected_transactions=5
    )
    validation.validate_batches(store, landing, make_batch(SECOND))
    report_df = store.read(validation.VALIDATION_REPORT)
    columns = (
        "batch_id",
        "transactions_records",
        "missing_files",
        "expected_transactions_mismatch",
        "total_errors",
    )
    assert collect_sorted_rows(report_df, *columns) == [
        (FIRST, 1, 0, 1, 1),
        (SECOND, 0, 5, None, 5),
    ]


def test_invalid_lines_are_quarantined_with_raw_text(spark, store):
    key = object_key(CUSTOMERS, FIRST)
    lines = [
        (9, key, "{}"),
        (2, key, ""),
        (5, key, "{"),
        (7, key, '{"customer_id": 1}'),
        (1, "stray", ""),
    ]
    triage.triage_and_quarantine(
        from_rows(spark, lines, "line_id long, object_key string, line_text string"),
        store,
    )
    assert collect_sorted_rows(
        store.read(triage.TRIAGE_QUARANTINE), "line_number", "verdict", "line_text"
    ) == [
        (1, "bad_key", ""),
        (2, "bad_json", "{"),
        (4, "missing_id", "{}"),
    ]
    corrected_df = from_rows(
        spark, [lines[3]], "line_id long, object_key string, line_text string"
    )
    triage.triage_and_quarantine(corrected_df, store)
    assert collect_sorted_rows(store.read(triage.TRIAGE_QUARANTINE), "object_key") == [
        ("stray",)
    ]


def count_published_lines(folder: Path) -> Counter:
    dir_by_file = {
        file: str(file.parent.relative_to(folder)) for file in folder.rglob("part-*")
    }
    return Counter(
        (rel_dir, line)
        for file, rel_dir in dir_by_file.items()
        for line in file.read_text().splitlines()
    )


def test_publish_rejects_changed_batch_unless_replace_is_set(spark, tmp_path):
    def make_lines(city: str, *batch_ids: str):
        rows = [
            (
                object_key(CUSTOMERS, batch),
                canonical({"customer_id": "C1", "city": city}),
            )
            for batch in batch_ids
        ]
        return from_rows(spark, rows, "object_key string, line_text string")

    def read_published_rows() -> list[tuple]:
        return collect_sorted_rows(
            triage.parse_valid_records(destination.all_lines(), city=text("city")),
            "batch_id",
            "city",
        )

    destination = LandingFolder(spark, str(tmp_path))
    publish.publish_records(make_lines("old", FIRST, FIRST, SECOND), destination)
    with pytest.raises(
        InvalidRequest, match=f"differ in customers/dt=2026-04-01/batch_id={FIRST}$"
    ):
        publish.publish_records(make_lines("new", FIRST, THIRD), destination)
    assert read_published_rows() == [(FIRST, "old"), (FIRST, "old"), (SECOND, "old")]
    publish.publish_records(make_lines("new", FIRST), destination, replace=True)
    assert read_published_rows() == [(FIRST, "new"), (SECOND, "old")]
    assert count_published_lines(tmp_path / "_superseded").total() == 2


def test_account_backfill_fills_only_missing_fields_and_recovers_from_interruption(
    spark, landing_of
):
    first_key = object_key(ACCOUNTS, FIRST)
    second_key = object_key(ACCOUNTS, SECOND)
    complete = {"account_id": "A3", "account_type": "other", "plan_tier": "GOLD"}
    incomplete = (
        '{"account_id": "A1", "account_type": "PLUS", "plan_tier": "", "balance": 1.50}'
    )
    landing = landing_of(
        {first_key: [incomplete, incomplete, "cut {", complete], second_key: [complete]}
    )
    with pytest.raises(InvalidRequest, match=FIRST):
        publish.fill_account_defaults(landing)
    with stopping_between_renames():
        publish.fill_account_defaults(landing, replace=True)
    assert publish.fill_account_defaults(landing) == []

    expected_prefix = '{"account_id":"A1","account_sub_type":"standard_checking","account_type":"PLUS","balance":1.50,'
    assert Counter(
        collect_sorted_rows(
            landing.lines().filter("line_text <> ''"), "object_key", "line_text"
        )
    ) == {
        (first_key, expected_prefix + '"plan_tier":"plus"}'): 2,
        (first_key, "cut {"): 1,
        (first_key, json.dumps(complete)): 1,
        (second_key, json.dumps(complete)): 1,
    }


def test_correction_preserves_line_counts_and_changes_only_republished_folders(
    spark, sample_bank
):
    published = collect_sorted_rows(
        run_spec("landing_envelopes", sample_bank),
        "source_object_key",
        "raw_record_hash",
    )
    before = Counter((str(Path(key).parent), digest) for key, digest in published)
    corrected = collect_sorted_rows(
        queries.correct_published_batches(spark, sample_bank)
    )
    after = Counter(
        {(folder, digest): count for folder, digest, _, count, _ in corrected}
    )
    replaced_folders = {folder for folder, *_, republished in corrected if republished}
    assert Counter(folder for folder, _ in after.elements()) == Counter(
        folder for folder, _ in before.elements()
    )
    assert {folder for folder, _ in after - before} == replaced_folders != set()
    assert all(folder.startswith("accounts/") for folder in replaced_folders)


def test_load_code_lists_preserves_values_and_runs_data_tests(store, tmp_path):
    header = "code_value,parent_code,code_label,code_group,tier_rank,is_paid,is_success,is_terminal,is_active"
    rows = [
        'top,," Top ""Étoile"", gold","",3,true,,,true',
        "top,,Again,,3,,,,false",
        ",,No code,,,,,,true",
    ]
    profile_df = load_code_lists(
        store,
        write_landing_objects(tmp_path / "csv", {"plan_tier.csv": [header, *rows]}),
    )
    assert collect_sorted_rows(
        profile_df, "code_set", "row_count", "active_count", "repeated_ranks"
    ) == [("plan_tier", 3, 2, 1)]
    lookup_rows = collect_sorted_rows(store.read("lookup_plan_tier"))
    assert (
        "top",
        None,
        ' Top "Étoile", gold',
        "",
        3,
        True,
        None,
        None,
        True,
    ) in lookup_rows
    assert collect_sorted_rows(store.read(TEST_RESULTS), "test_name", "failures") == [
        ("not_null", 1),
        ("unique", 1),
    ]

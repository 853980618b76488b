"""Test helpers for building small source tables and comparing results."""

import hashlib
import inspect
import io
import json
import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, date, datetime
from pathlib import Path
from types import ModuleType
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from ledgerloom.domains import DOMAINS, Domain
from ledgerloom.operators.sequences import MIN_CHUNK_ROWS_SETTING
from ledgerloom.sources.files import Folder
from ledgerloom.sources.schemas import SOURCE_SCHEMAS
from ledgerloom.sources.store import SMALL_TABLE_BYTES_SETTING
from ledgerloom.specs import find_spec_files, build_spec_sql

# Force the large-table code paths on small tables: disable auto-broadcast, chunk groups and rewrite file by file.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    MIN_CHUNK_ROWS_SETTING: 2,
    SMALL_TABLE_BYTES_SETTING: 0,
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def canonical(record: object) -> str:
    return json.dumps(record, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def object_key(domain: Domain, batch_id: str) -> str:
    return f"{domain.name}/dt={date.fromisoformat(batch_id[:8])}/batch_id={batch_id}/{domain.name}.jsonl"


def make_raw_row(
    domain: Domain, row_id: int, record: dict | str, **overrides: object
) -> dict:
    """Build a raw table row with ingestion metadata. A string record is used verbatim as the payload."""
    payload = record if isinstance(record, str) else canonical(record)
    batch_id = overrides.get("batch_id") or "20260301_0000"
    key = object_key(domain, batch_id)
    return {
        "id": row_id,
        domain.raw_id_column: f"label-{row_id}",
        "payload": payload,
        "source_system": "object_store",
        "source_bucket": "test-landing",
        "source_object_key": key,
        "source_file_path": f"s3://test-landing/{key}",
        "dt": date.fromisoformat(batch_id[:8]),
        "batch_id": batch_id,
        "raw_record_hash": hashlib.sha256(payload.encode()).hexdigest(),
        "loaded_at": parse_utc("2026-03-01 01:00"),
        **overrides,
    }


def write_table(path: Path, name: str, rows: Iterable[dict]) -> None:
    fields = [column.split() for column in SOURCE_SCHEMAS[name].split(",")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write every source table to the folder. Omitted tables are written empty."""
    for name in SOURCE_SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def read_table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first and timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.select(list(columns)) if columns else table
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(sql: str, folder: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in SOURCE_SCHEMAS:
            conn.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return conn.sql(sql).to_arrow_table()


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, with a small relative tolerance for doubles."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected), strict=True
    ):
        assert all(
            map(_same_value, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _same_value(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12)
    return got == wanted


def find_queries_with_specs(
    module: ModuleType, extra_roots: Iterable[Path] = ()
) -> list[Callable]:
    """Return the functions defined in the module that have a SQL spec of the same name."""
    spec_files = find_spec_files(extra_roots)
    functions = inspect.getmembers(module, inspect.isfunction)
    return [
        query
        for name, query in functions
        if name in spec_files and query.__module__ == module.__name__
    ]


def run_spec(name: str, folder: str, extra_roots: Iterable[Path] = ()) -> pa.Table:
    return run_sql(build_spec_sql(name, extra_roots), folder)


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue().partition("== Initial Plan ==")[0]


def write_landing_objects(
    folder: Path, objects: Mapping[str, Iterable[dict | str]]
) -> str:
    """Write one JSON Lines file per object key. String records are written verbatim."""
    for key, lines in objects.items():
        (folder / key).parent.mkdir(parents=True, exist_ok=True)
        text = "".join(
            f"{line if isinstance(line, str) else json.dumps(line)}\n" for line in lines
        )
        (folder / key).write_bytes(text.encode())
    return str(folder)


@contextmanager
def stopping_before_commit() -> Iterator[None]:
    """Simulate a crash between writing data files and committing, and assert that the block fails."""
    with (
        patch.object(
            Folder, "publish_text", side_effect=RuntimeError("stopped by the test")
        ),
        pytest.raises(Exception, match="stopped by the test"),
    ):
        yield


@contextmanager
def stopping_between_renames() -> Iterator[None]:
    """Simulate a crash between the first and second folder renames, and assert that the block fails."""
    allowed_renames = [Folder.rename]

    def rename_once(*args: object) -> None:
        if not allowed_renames:
            raise RuntimeError("stopped by the test")
        allowed_renames.pop()(*args)

    with patch.object(Folder, "rename", rename_once), pytest.raises(
        RuntimeError, match="stopped by the test"
    ):
        yield


@contextmanager
def expecting_rows_written(folder: Path, count: int) -> Iterator[None]:
    """Assert that the Parquet files added by the block contain `count` rows in total."""
    existing_files = set(folder.rglob("part-*.parquet"))
    yield
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in set(folder.rglob("part-*.parquet")) - existing_files
        )
        == count
    )


@contextmanager
def recording_writes() -> Iterator[list[DataFrame]]:
    """Capture the DataFrames that the block writes as Parquet."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def record_write(writer: DataFrameWriter, path: str) -> None:
        written_dfs.append(writer._df)
        original_write(writer, path)

    with patch.object(DataFrameWriter, "parquet", record_write):
        yield written_dfs


def count_folder_readers(folder: str, dfs: Iterable[DataFrame]) -> int:
    """Count the DataFrames with input files under the named folder, such as a stored table's directory."""
    return sum(any(f"/{folder}/" in file for file in df.inputFiles()) for df in dfs)


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Corrupt the files for the duration of the block, so that any job that opens one fails."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file in original_contents:
        file.write_bytes(b"not Parquet")
    try:
        yield
    finally:
        for file, content in original_contents.items():
            file.write_bytes(content)


def make_valid_batch(batch_id: str) -> dict[str, list[dict]]:
    """Build six landing objects, each with one synthetic record that has valid foreign keys and passes every check."""
    timestamp = f"{date.fromisoformat(batch_id[:8])}T00:00:00Z"
    customer_key = {"customer_id": f"C{batch_id[:8]}"}
    account_keys = {**customer_key, "account_id": f"A{batch_id[:8]}"}
    merchant_key = {"merchant_id": f"M{batch_id[:8]}"}
    records = [
        {**customer_key, "signup_channel": "organic", "created_at": timestamp},
        {**account_keys, "account_type": "plus"},
        {**merchant_key, "risk_tier": "low"},
        {
            **account_keys,
            **merchant_key,
            "transaction_id": f"t{batch_id}",
            "transaction_type": "deposit",
            "amount": 12.5,
            "currency": "eur",
            "status": "completed",
            "transaction_timestamp": timestamp,
        },
        {
            **account_keys,
            "event_id": f"e{batch_id}",
            "event_name": "signup_completed",
            "event_timestamp": timestamp,
            "event_properties": {},
        },
        {
            **customer_key,
            "kyc_application_id": f"k{batch_id}",
            "kyc_status": "pending",
            "kyc_level": "basic",
            "document_type": "passport",
            "review_channel": "manual",
            "reviewer_type": "system",
            "risk_score": 5,
        },
    ]
    return {
        object_key(domain, batch_id): [record]
        for domain, record in zip(DOMAINS, records, strict=True)
    }

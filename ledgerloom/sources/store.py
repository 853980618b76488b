"""A Parquet table store with atomic multi-table transactions.

Spark writes every change to a new folder. A commit is a small JSON manifest listing each table's parts, so
readers see all of a transaction or none of it, and an interrupted job leaves the previous version intact.
Files are never modified or deleted.

Raw tables are partitioned by day, and the manifest records each part's min/max batch, object key, load time and id,
so processing one batch skips the files of other days. Upserts are merge-on-read: only the incoming rows are
written, and readers filter out superseded rows until `compact` removes them.
"""

import math
import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from functools import cached_property
from itertools import accumulate
from typing import TypedDict
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr
from pyspark.sql.types import LongType, StructType

from ledgerloom.errors import InvalidRequest
from ledgerloom.functions.sql import comma_join
from ledgerloom.operators.frames import from_rows, project, summarise
from ledgerloom.operators.joins import (
    join_dimension,
    without_broadcast_if_large,
    semi_join_parent,
    anti_join_parent,
)
from ledgerloom.operators.schema import column_types, conform_to_schema
from ledgerloom.session import (
    configure_session,
    scale_shuffle_partitions,
    create_scratch_folder,
)
from ledgerloom.sources.commits import CommitLog
from ledgerloom.sources.files import Folder, escape_glob
from ledgerloom.sources.schemas import RAW_TABLES
from ledgerloom.sources.spans import Span, plain, filter_by_ranges
from ledgerloom.sources.tables import ParquetFolder

# Up to this size, joining the full table is faster than pre-filtering it to the required keys.
SMALL_TABLE_BYTES_SETTING = "spark.ledgerloom.smallTableBytes"
DEFAULT_SMALL_TABLE_BYTES = 64 * 2**20

TARGET_FILE_BYTES = 256 * 2**20

_STATS_COLUMNS = ("dt", "batch_id", "source_object_key", "loaded_at", "id")
_PART_NAME_PATTERN = re.compile("[0-9a-f]{32}")


class Part(TypedDict, total=False):
    bytes: int
    # Raw tables only: file count and per-column min/max statistics.
    files: int
    extents: dict[str, list]
    # Upserts only: the upsert's sequence number within the table.
    turn: int
    # Compactions only: the target file size in bytes.
    merged_to: int


# Keyed by file path, or folder path with a trailing slash. Paths inside the store are relative to its root.
Parts = dict[str, Part]


class StoreVersion:
    """A snapshot of the tables at one commit. `marks` holds the job bookmarks committed with the data."""

    def __init__(self, spark: SparkSession, folder: Folder, manifest: dict):
        self.spark = spark
        self.marks: dict[str, int | str] = manifest["marks"]
        self.tables_read: set[str] = set()
        self._folder = folder
        self._tables: dict[str, dict] = manifest["tables"]

    def names(self) -> list[str]:
        return sorted(self._tables)

    def exists(self, name: str) -> bool:
        return name in self._tables

    def schema(self, name: str) -> StructType:
        return StructType.fromJson(self._table(name)["schema"])

    def columns(self, name: str) -> list[str]:
        return self.schema(name).names

    def epoch(self, name: str) -> str:
        return self._table(name)["epoch"]

    def expired_before(self, name: str) -> str | None:
        return self.notes(name).get("expired_before")

    def notes(self, name: str) -> dict:
        """Return the metadata that jobs recorded for the table. It is cleared on replace or truncate."""
        return dict(self._tables.get(name, {}).get("notes", {}))

    def parts(self, name: str, *spans: Span) -> Parts:
        """Return the table's parts, pruned by the spans if given. Empty if the table is missing or truncated."""
        return {
            path: part
            for path, part in self._tables.get(name, {}).get("parts", {}).items()
            if not spans
            or any(span.overlaps(part.get("extents", {})) for span in spans)
        }

    def size_of(self, name: str) -> int:
        return _total_bytes(self.parts(name))

    @cached_property
    def small_bytes(self) -> int:
        return int(
            self.spark.conf.get(
                SMALL_TABLE_BYTES_SETTING, str(DEFAULT_SMALL_TABLE_BYTES)
            )
        )

    def read(self, name: str, *spans: Span) -> DataFrame:
        self.tables_read.add(name)
        return filter_by_ranges(self._live_rows(name, self.parts(name, *spans)), spans)

    def _table(self, name: str) -> dict:
        if not self.exists(name):
            raise InvalidRequest(f"no table {name!r} in {self._folder.uri}")
        return self._tables[name]

    def _upserts(self, name: str) -> Parts:
        return {path: part for path, part in self.parts(name).items() if "turn" in part}

    def _live_rows(self, name: str, parts: Parts) -> DataFrame:
        """Read the parts, excluding rows superseded by a later upsert of the same key."""
        scale_shuffle_partitions(self.spark, _total_bytes(parts))
        if not (upserts := self._upserts(name)):
            return self._scan(name, parts)
        # Rows from the latest upsert can't have been superseded, so they bypass the join.
        latest_paths = [
            path
            for path, part in parts.items()
            if part.get("turn") == self._table(name)["turn"]
        ]
        earlier_df = self._scan(
            name, [path for path in parts if path not in latest_paths], with_turn=True
        )
        # A struct join key is null-safe. The key columns pass through the join only inside that struct.
        key_columns = self._table(name)["key"]
        join_key = f"struct({comma_join(key_columns)}) AS _key"
        max_sequence_df = summarise(
            self._scan(name, upserts, with_turn=True),
            [join_key],
            _last_turn="max(_turn)",
        )
        max_sequence_df = without_broadcast_if_large(
            max_sequence_df, _total_bytes(upserts)
        )
        joined_df = join_dimension(
            project(earlier_df, "*", join_key).drop(*key_columns),
            max_sequence_df,
            ["_key"],
        )
        live_df = project(
            joined_df.filter("_last_turn IS NULL OR _turn = _last_turn"), "*", "_key.*"
        )
        return self._scan(name, latest_paths).unionByName(
            live_df.drop("_key", "_turn", "_last_turn")
        )

    def _scan(
        self, name: str, parts: Iterable[str], with_turn: bool = False
    ) -> DataFrame:
        schema = (
            self.schema(name).add("_turn", LongType())
            if with_turn
            else self.schema(name)
        )
        paths = [
            escape_glob(part if ":/" in part else self._folder.uri_of(part))
            for part in parts
        ]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else from_rows(self.spark, [], schema.toDDL())
        )


class Transaction(StoreVersion):
    """A set of changes that stays isolated until commit. Different tables may be modified concurrently."""

    def attach(self, source: ParquetFolder, name: str) -> None:
        """Create a table as a shallow clone of a source table, sharing its files without modifying them."""
        table_folder = Folder(self.spark, source.uri_of(name))
        entries = table_folder.entries()
        if any(entry.is_folder for entry in entries):
            # Partition values are encoded in folder names, so these files can't be read individually.
            self.replace(name, source.read(name))
            return
        is_folder = table_folder.is_folder("")
        files = {
            table_folder.uri_of(entry.name if is_folder else ""): Part(bytes=entry.size)
            for entry in entries
        }
        self._start_over(name, source.schema(name), files)

    def create_if_missing(self, name: str, schema: str | StructType) -> None:
        if not self.exists(name):
            self._start_over(
                name,
                StructType.fromDDL(schema) if isinstance(schema, str) else schema,
                {},
            )

    def truncate(self, name: str) -> None:
        if self.exists(name):
            self._start_over(name, self.schema(name), {})

    def drop(self, name: str) -> None:
        self._tables.pop(name, None)

    def note(self, name: str, **notes: object) -> None:
        if self.notes(name) | notes != self.notes(name):
            self._revise(name, notes=self.notes(name) | notes)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return the rows as stored."""
        self._start_over(name, df.schema, self._write(name, df))
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append `df`, conformed to the table's schema, and return the appended rows as stored."""
        if not self.exists(name):
            return self.replace(name, df)
        self._fold(name)
        new_parts = self._write(name, conform_to_schema(df, self.schema(name)))
        self._revise(name, parts=self.parts(name) | new_parts)
        return self._scan(name, new_parts)

    def upsert(self, name: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Upsert `df`, superseding all existing rows with the same keys, and return the upserted rows as stored.

        Existing data is only read or rewritten if the key columns change or a column is dropped or changes type.
        The table adopts the schema of `df`, and new columns are null in existing rows.
        """
        if not self.parts(name):
            return self.replace(name, df)
        if self._table(name).get("key") != list(keys):
            self._fold(name)
        if (
            not column_types(self.schema(name)).items()
            <= column_types(df.schema).items()
        ):
            # Rewrite the old files, or a dropped column's values would reappear if the column were added again.
            self.replace(name, conform_to_schema(self.read(name), df.schema))
        sequence_number = self._table(name).get("turn", 0) + 1
        new_parts = self._write(name, project(df, "*", _turn=f"{sequence_number}L"))
        parts = self.parts(name) | {
            path: part | Part(turn=sequence_number) for path, part in new_parts.items()
        }
        self._revise(
            name,
            schema=_serialize_schema(df.schema),
            key=list(keys),
            turn=sequence_number,
            parts=parts,
            epoch=_generate_id(),
        )
        return self._scan(name, new_parts)

    def delete(self, name: str, condition: str | Span) -> int:
        """Delete the rows matching a SQL condition or span, and return the number deleted."""
        spans = [condition] if isinstance(condition, Span) else []
        predicate = condition.condition if spans else condition
        return self._delete(
            name,
            spans,
            lambda df: df.filter(predicate),
            lambda df: df.filter(f"({predicate}) IS NOT TRUE"),
        )

    def delete_matching(self, name: str, keys_df: DataFrame, *spans: Span) -> int:
        """Delete the rows matching the distinct keys in `keys_df`. Spans prune the scan and must cover all matches."""
        return self._delete(
            name,
            spans,
            lambda df: semi_join_parent(
                filter_by_ranges(df, spans), keys_df, keys_df.columns
            ),
            lambda df: anti_join_parent(df, keys_df, keys_df.columns),
        )

    def expire(self, name: str, cutoff: datetime) -> int:
        """Delete the rows loaded before `cutoff`. The epoch is preserved, and `expired_before` reports the cutoff."""
        epoch = self.epoch(name)
        if deleted_count := self.delete(
            name, Span("loaded_at", high=cutoff - timedelta(microseconds=1))
        ):
            self._revise(name, epoch=epoch)
            self.note(
                name, expired_before=max(plain(cutoff), self.expired_before(name) or "")
            )
        return deleted_count

    def compact(
        self,
        name: str,
        target_bytes: int = TARGET_FILE_BYTES,
        date_range: Span | None = None,
    ) -> None:
        """Remove rows superseded by upserts and merge small files. Raw tables are merged per day within `date_range`.

        Files that need no merging are untouched. Table contents don't change, so concurrent appends and upserts are safe.
        """
        self._fold(name)
        parts_by_day: dict[tuple, Parts] = defaultdict(dict)
        for path, part in (
            self.parts(name, date_range) if date_range else self.parts(name)
        ).items():
            parts_by_day[tuple(part.get("extents", {}).get("dt", ()))][path] = part
        plans = {
            day: plan
            for day, parts in parts_by_day.items()
            if (plan := _plan_compaction(parts, target_bytes))
        }
        if unpartitioned_plan := plans.pop((), None):
            parts, num_files = unpartitioned_plan
            self._exchange(
                name,
                parts,
                self._write(
                    name, self._scan(name, parts).repartition(num_files), target_bytes
                ),
            )
        if plans:
            old_parts = {
                path: part
                for parts, _ in plans.values()
                for path, part in parts.items()
            }
            compacted_df = _repartition_into_files(
                self._scan(name, old_parts),
                {day[0]: count for day, (_, count) in plans.items()},
            )
            self._exchange(
                name,
                old_parts,
                self._write(name, compacted_df, target_bytes, old_parts),
            )

    def manifest(self) -> dict:
        return {"tables": self._tables, "marks": self.marks}

    def _fold(self, name: str) -> None:
        if self._upserts(name):
            parts = self.parts(name)
            self._exchange(name, parts, self._write(name, self._live_rows(name, parts)))

    def _delete(
        self,
        name: str,
        spans: Sequence[Span],
        delete_filter: Callable,
        keep_filter: Callable,
    ) -> int:
        """Delete rows using copy-on-write. Fully matched files are dropped, and only partial matches are rewritten."""
        self._fold(name)
        self.tables_read.add(name)
        match_counts = self._count_per_file(
            name, self.parts(name, *spans), delete_filter
        )
        if not match_counts:
            return 0
        matched_files = dict(
            zip(match_counts, self._single_out(name, match_counts), strict=True)
        )
        total_counts = self._count_per_file(name, matched_files.values(), lambda df: df)
        to_rewrite = [
            path
            for file, path in matched_files.items()
            if match_counts[file] < total_counts[file]
        ]
        new_parts = (
            self._write(
                name,
                conform_to_schema(
                    keep_filter(self._scan(name, to_rewrite)), self.schema(name)
                ),
            )
            if to_rewrite
            else {}
        )
        self._exchange(name, matched_files.values(), new_parts)
        self._revise(name, epoch=_generate_id())
        return sum(match_counts.values())

    def _count_per_file(
        self, name: str, parts: Iterable[str], row_filter: Callable
    ) -> dict[tuple[str, ...], int]:
        """Count the rows passing `row_filter` in each file, keyed by the file's last three path segments."""
        if not parts:
            return {}
        df = project(
            self._scan(name, parts),
            "*",
            _file="substring_index(_metadata.file_path, '/', -3)",
        )
        counts = summarise(row_filter(df), ["_file"], chosen="count(*)").collect()
        return {tuple(unquote(file).split("/")): count for file, count in counts}

    def _single_out(self, name: str, files: Iterable[tuple[str, ...]]) -> list[str]:
        """Expand the folder parts containing `files` into one part per file, and return the part paths of `files`."""
        folders = {(*file[:2], "") for file in files}
        for path, part in self.parts(name).items():
            if tuple(path.split("/")[-3:]) in folders:
                entries = self._folder.entries(path)
                self._exchange(
                    name,
                    [path],
                    {
                        path + entry.name: part | Part(bytes=entry.size, files=1)
                        for entry in entries
                    },
                )
        paths_by_suffix = {
            tuple(path.split("/")[-3:]): path for path in self.parts(name)
        }
        return [paths_by_suffix[file] for file in files]

    def _write(
        self,
        name: str,
        df: DataFrame,
        target_bytes: int | None = None,
        old_parts: Parts | None = None,
    ) -> Parts:
        folder = f"{name}/{_generate_id()}/"
        base_metadata = Part(merged_to=target_bytes) if target_bytes else Part()
        uri = self._folder.uri_of(folder)
        if (
            name not in RAW_TABLES
            or not {"dt": "date", "id": "bigint"}.items()
            <= column_types(df.schema).items()
        ):
            df.write.parquet(uri)
            return {folder: base_metadata | Part(bytes=self._folder.size_of(folder))}

        # Partition by a copy of dt so that dt stays in the files and each partition can be read independently.
        project(df, "*", part_day="dt").write.partitionBy("part_day").parquet(uri)
        if old_parts:
            return {
                path: base_metadata | part
                for path, part in self._merged_days(folder, old_parts).items()
            }
        written_df = (
            self.spark.read.schema(df.schema)
            .option("recursiveFileLookup", "true")
            .parquet(escape_glob(uri))
        )
        stats_columns = [column for column in _STATS_COLUMNS if column in df.columns]
        stats_df = summarise(
            written_df,
            ["split_part(_metadata.file_path, '/', -2) AS day"],
            sizes="collect_set(struct(_metadata.file_name, _metadata.file_size)).file_size",
            **{
                column: f"array(min({column}), max({column}))"
                for column in stats_columns
            },
        ).withColumn("dt", col("dt").cast("array<string>"))
        return {
            f"{folder}{unquote(stats['day'])}/": base_metadata
            | Part(
                bytes=sum(stats["sizes"]),
                files=len(stats["sizes"]),
                extents={
                    column: list(map(plain, stats[column])) for column in stats_columns
                },
            )
            for stats in stats_df.toArrow().to_pylist()
        }

    def _merged_days(self, folder: str, old_parts: Parts) -> Parts:
        """Build metadata for compacted partitions without a scan. The rows are unchanged, so the old ranges apply."""
        ranges_by_partition = defaultdict(list)
        for path, part in old_parts.items():
            ranges_by_partition[f"{folder}{path.split('/')[-2]}/"].append(
                part["extents"]
            )
        new_parts = {}
        for path, part_ranges in ranges_by_partition.items():
            sizes = [file.size for file in self._folder.entries(path)]
            new_parts[path] = Part(
                bytes=sum(sizes),
                files=len(sizes),
                extents=_merge_column_ranges(part_ranges),
            )
        return new_parts

    def _exchange(self, name: str, old_paths: Iterable[str], new_parts: Parts) -> None:
        parts = self.parts(name)
        for path in old_paths:
            del parts[path]
        self._tables[name]["parts"] = parts | new_parts

    def _start_over(self, name: str, schema: StructType, parts: Parts) -> None:
        self._tables[name] = {
            "schema": _serialize_schema(schema),
            "parts": parts,
            "epoch": _generate_id(),
            "revision": _generate_id(),
        }

    def _revise(self, name: str, **changes: object) -> None:
        """Update the table's manifest entry and assign a new revision so that other writers can detect the change."""
        self._tables[name].update(changes, revision=_generate_id())


class TableStore:
    """A folder of tables and their commit log. Jobs may write concurrently if they don't depend on the same tables."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = configure_session(spark)
        self.folder = Folder(spark, path)
        self._commits = CommitLog(Folder(spark, self.folder.uri_of("_commits")))

    @classmethod
    def temporary(cls, spark: SparkSession) -> "TableStore":
        """Create an empty store in the shared scratch space."""
        return cls(spark, create_scratch_folder(spark, "store"))

    @classmethod
    def copy_of(cls, source: ParquetFolder, names: Iterable[str]) -> "TableStore":
        """Create a temporary store with clones of source tables, for testing a job that modifies them."""
        store = cls.temporary(source.spark)
        with store.transaction() as transaction:
            for name in names:
                transaction.attach(source, name)
        return store

    def current(self) -> StoreVersion:
        """Return the latest snapshot. Use a single snapshot for consistent reads across tables."""
        return StoreVersion(
            self.spark,
            self.folder,
            self._commits.manifest(self._commits.latest_number()),
        )

    def read(self, name: str, *spans: Span) -> DataFrame:
        return self.current().read(name, *spans)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction and commit it if the block exits without an exception."""
        base_version = self._commits.latest_number()
        transaction = Transaction(
            self.spark, self.folder, self._commits.manifest(base_version)
        )
        yield transaction
        self._commits.commit(
            base_version, transaction.manifest(), transaction.tables_read
        )

    def unused_paths(self) -> Iterator[str]:
        """Yield paths the latest version doesn't reference. They can be deleted to free space once no job is running."""
        version = self.current()
        referenced_paths = {
            path.rstrip("/") for name in version.names() for path in version.parts(name)
        }
        ancestor_paths = {
            path.rsplit("/", depth)[0] for path in referenced_paths for depth in (1, 2)
        }

        def find_unreferenced(path: str) -> Iterator[str]:
            if path in ancestor_paths:
                for entry in self.folder.entries(path):
                    yield from find_unreferenced(f"{path}/{entry.name}")
            elif path not in referenced_paths:
                yield self.folder.uri_of(path)

        for table in (entry.name for entry in self.folder.entries() if entry.is_folder):
            for write_id in (
                entry.name
                for entry in self.folder.entries(table)
                if _PART_NAME_PATTERN.fullmatch(entry.name)
            ):
                yield from find_unreferenced(f"{table}/{write_id}")


def _plan_compaction(parts: Parts, target_bytes: int) -> tuple[Parts, int] | None:
    """Return the parts to compact and the output file count, or None if compaction wouldn't help."""
    if _total_bytes(parts) > target_bytes:
        parts = {
            path: part
            for path, part in parts.items()
            if 2 * part["bytes"] < target_bytes * part.get("files", 1)
        }
    num_files = max(math.ceil(_total_bytes(parts) / target_bytes), 1)
    is_compacted = all(part.get("merged_to") == target_bytes for part in parts.values())
    return (
        None
        if is_compacted
        or num_files >= sum(part.get("files", 1) for part in parts.values())
        else (parts, num_files)
    )


def _repartition_into_files(
    df: DataFrame, files_per_day: dict[str | None, int]
) -> DataFrame:
    """Repartition to one task per output file per day. Avoids a sort, as decompressed rows far exceed the file size."""
    *offsets, num_partitions = accumulate(files_per_day.values(), initial=0)
    day_layout = zip(files_per_day, files_per_day.values(), offsets, strict=True)
    layout_df = from_rows(
        df.sparkSession, day_layout, "day string, _files int, _first int"
    )
    joined_df = df.join(
        broadcast(project(layout_df, "_files", "_first", _day="date(day)")),
        expr("dt <=> _day"),
    )
    return joined_df.repartitionById(
        num_partitions, expr("_first + pmod(hash(id), _files)")
    ).drop("_day", "_files", "_first")


def _merge_column_ranges(part_ranges: Sequence[dict[str, list]]) -> dict[str, list]:
    """Merge min/max statistics for the columns present in every part. All-null columns get None bounds."""
    merged_ranges = {}
    for column in _STATS_COLUMNS:
        if all(column in ranges for ranges in part_ranges):
            bounds = [
                bound
                for ranges in part_ranges
                for bound in ranges[column]
                if bound is not None
            ]
            merged_ranges[column] = [
                min(bounds, default=None),
                max(bounds, default=None),
            ]
    return merged_ranges


def _total_bytes(parts: Parts) -> int:
    return sum(part["bytes"] for part in parts.values())


def _serialize_schema(schema: StructType) -> dict:
    return schema.toNullable().jsonValue()


def _generate_id() -> str:
    return uuid.uuid4().hex

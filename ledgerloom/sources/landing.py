"""Landing zone reader for JSON Lines objects at DOMAIN/dt=YYYY-MM-DD/batch_id=YYYYMMDD_HHMM/DOMAIN.jsonl."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.domains import DOMAINS, Domain
from ledgerloom.errors import InvalidRequest
from ledgerloom.functions.sql import literal, matches
from ledgerloom.functions.times import DATE_PATTERN
from ledgerloom.operators.frames import derive, from_rows, project, summarise, union_all
from ledgerloom.operators.joins import join_dimension
from ledgerloom.operators.sequences import with_running_sum
from ledgerloom.session import checkpoint, configure_session, create_scratch_folder
from ledgerloom.sources.files import File, Folder, escape_glob
from ledgerloom.sources.publishing import STAGING_DIR, SUPERSEDED_DIR

BATCH_KEY = ("dt", "batch_id")

_BATCH_ID_PATTERN = r"\d{8}_\d{4}"
_OBJECT_KEY_PATTERN = rf"({'|'.join(d.name for d in DOMAINS)})/dt=({DATE_PATTERN})/batch_id=({_BATCH_ID_PATTERN})/\1\.jsonl"
_URI_PREFIX_PATTERN = r"\A[^:/]+:(?://[^/]*)?"
_PART_FILE_PATTERN = r"/part-\d{5,}-[0-9a-f-]{36}[^/]*\z"
_ESCAPED_SUFFIX_PATTERN = r"(?:\A|(?<=/))escaped=([^/]*)\z"
_HIDDEN_PATH_PATTERN = re.compile(r"(\A|/)[._]")
# Writer artifacts to ignore: success markers, checksums, and in-progress or superseded files.
_IGNORED_PATH_PATTERN = re.compile(
    rf"\A({STAGING_DIR}|{SUPERSEDED_DIR})/|(\A|/)(_temporary/|\.spark-staging-|_SUCCESS\Z|\.[^/]*\.crc\Z)"
)
_READ_OPTIONS = {"recursiveFileLookup": "true", "lineSep": "\n"}
_FILE_SPLIT_COLUMNS = (
    "_metadata.file_path AS _file",
    "_metadata.file_block_start AS _offset",
)


@dataclass(frozen=True)
class Batch:
    dt: date
    batch_id: str

    def __post_init__(self) -> None:
        if not re.fullmatch(_BATCH_ID_PATTERN, self.batch_id, re.ASCII):
            raise InvalidRequest(
                f"batch id {self.batch_id!r} isn't of the form YYYYMMDD_HHMM"
            )


def batch_pattern(batch: Batch | None, domain: Domain | None = None) -> str:
    """Build a glob for batch folders, using a wildcard where `batch` or `domain` is None."""
    domain_glob = domain.name if domain else "*"
    return (
        f"{domain_glob}/dt={batch.dt}/batch_id={batch.batch_id}"
        if batch
        else f"{domain_glob}/dt=*/batch_id=*"
    )


def parse_object_key(key: str) -> tuple[str, Batch]:
    """Validate an object key and return its domain name and batch."""
    match = re.fullmatch(_OBJECT_KEY_PATTERN, key, re.ASCII)
    if match is None:
        raise InvalidRequest(f"{key!r} isn't a valid object key")
    try:
        return match[1], Batch(date.fromisoformat(match[2]), match[3])
    except ValueError as error:
        raise InvalidRequest(f"{key!r} isn't a valid object key: {error}") from error


def with_key_parts(df: DataFrame) -> DataFrame:
    """Add `domain`, `dt` and `batch_id` columns parsed from `object_key`. All three are null for an invalid key."""
    dt_expr = (
        "try_cast(substring(substring_index(object_key, '/dt=', -1), 1, 10) AS date)"
    )
    dated_df = project(
        df, "*", dt=f"IF({matches('object_key', _OBJECT_KEY_PATTERN)}, {dt_expr}, NULL)"
    )
    return project(
        dated_df,
        "*",
        domain="nvl2(dt, substring_index(object_key, '/', 1), NULL)",
        batch_id="nvl2(dt, substring(substring_index(object_key, '/batch_id=', -1), 1, 13), NULL)",
    )


class LandingFolder:
    """A landing zone on a file system. `origin` is the URI recorded for lineage and defaults to the folder's URI.

    An object is either a single file or a set of Spark part files, stored in a folder named after the object or
    directly in the batch folder. If a key isn't a valid path (e.g. it has an empty segment), the remainder of
    the key is percent-encoded and stored under the name `escaped=REST`.
    """

    def __init__(self, spark: SparkSession, path: str, origin: str | None = None):
        self.spark = configure_session(spark)
        self.folder = Folder(spark, path)
        self.origin = origin or self.folder.uri

    @classmethod
    def temporary(
        cls, spark: SparkSession, origin: str | None = None
    ) -> "LandingFolder":
        """Create an empty landing zone in the shared scratch space."""
        return cls(spark, create_scratch_folder(spark, "landing"), origin)

    def files(self, prefix: str = "") -> DataFrame:
        """Return the `key`, `size_bytes`, `last_modified` and `object_key` of every file under a key prefix."""
        files_df = from_rows(
            self.spark,
            self._list(prefix),
            "key string, size_bytes bigint, millis bigint",
        )
        last_modified = "timestamp_millis(millis)"
        return project(
            files_df,
            "key",
            "size_bytes",
            last_modified=last_modified,
            object_key=_object_key_expr("key"),
        )

    def lines(self, patterns: Sequence[str] = ("",)) -> DataFrame:
        """Read `object_key` and `line_text` from files matching the globs (default: all), splitting large files.

        One blank sentinel line per file is appended to its object so that empty objects still appear. The
        underscore-prefixed columns let `add_line_numbers` restore line order. Like all Spark readers, this skips
        names that start with a dot or an underscore, which never occur in valid keys.
        """
        return self._lines_of(self._matching(patterns), unreadable=[])

    def all_lines(self, folder: str = "") -> DataFrame:
        """Like `lines`, but read every object in a folder, even hidden ones. Unreadable objects yield a null line."""
        paths = self._matching([escape_glob(folder)])
        hidden_keys = [
            file.name
            for file in self._list(folder and f"{folder}/")
            if _HIDDEN_PATH_PATTERN.search(file.name)
        ]
        unreadable = [
            key
            for key in hidden_keys
            if _HIDDEN_PATH_PATTERN.search(key.rpartition("/")[2])
        ]
        paths += [
            escape_glob(self.folder.uri_of(key))
            for key in set(hidden_keys).difference(unreadable)
        ]
        return self._lines_of(paths, unreadable)

    def stream(self) -> DataFrame:
        """Stream lines from new files. Each file is read once, so re-uploads aren't detected."""
        text_df = self.spark.readStream.options(**_READ_OPTIONS).text(
            escape_glob(self.folder.uri)
        )
        return self._as_lines(text_df.selectExpr("*", *_FILE_SPLIT_COLUMNS))

    def _list(self, prefix: str) -> list[File]:
        parent_dir = prefix.rpartition("/")[0]
        files = (
            self.folder.all_files(parent_dir) if self.folder.exists(parent_dir) else []
        )
        return [
            file
            for file in files
            if file.name.startswith(prefix)
            and not _IGNORED_PATH_PATTERN.search(file.name)
        ]

    def _matching(self, patterns: Sequence[str]) -> list[str]:
        if not self.folder.exists():
            raise InvalidRequest(f"there is no landing zone at {self.folder.uri}")
        return [
            self.folder.pattern_of(pattern)
            for pattern in patterns
            if self.folder.count_matches(pattern)
        ]

    def _lines_of(self, paths: list[str], unreadable: list[str]) -> DataFrame:
        schema = "_file string, _offset bigint, value string"
        if paths:
            text_df = (
                self.spark.read.options(**_READ_OPTIONS)
                .text(paths)
                .selectExpr("*", *_FILE_SPLIT_COLUMNS)
            )
        else:
            text_df = from_rows(self.spark, [], schema)
        sentinels = [(file, -1, "") for file in text_df.inputFiles()]
        sentinels += [(self.folder.uri_of(quote(key)), -1, None) for key in unreadable]
        return union_all(
            with_sequence_ids(self._as_lines(df))
            for df in (text_df, from_rows(self.spark, sentinels, schema))
        )

    def _as_lines(self, text_df: DataFrame) -> DataFrame:
        lines_df = project(
            text_df, "_offset", _file=self._key_of("_file"), line_text="value"
        )
        return derive(lines_df, object_key=_object_key_expr("_file"))

    def _key_of(self, file_uri: str) -> str:
        depth = re.sub(_URI_PREFIX_PATTERN, "", self.folder.uri).rstrip("/").count("/")
        root_pattern = literal(rf"{_URI_PREFIX_PATTERN}(?:/[^/]+){{{depth}}}/")
        return f"url_decode(replace(regexp_replace({file_uri}, {root_pattern}, ''), '+', '%2B'))"


def _object_key_expr(file_key: str) -> str:
    batch_part_pattern = literal(
        rf"\A((\w+)/dt=[^/]*/batch_id=[^/]*){_PART_FILE_PATTERN}"
    )
    path = f"regexp_replace(regexp_replace({file_key}, {batch_part_pattern}, '$1/$2.jsonl'), {literal(_PART_FILE_PATTERN)}, '')"
    decoded_suffix = f"try_url_decode(replace(regexp_extract({path}, {literal(_ESCAPED_SUFFIX_PATTERN)}), '+', '%2B'))"
    unescaped = f"regexp_replace({path}, {literal(_ESCAPED_SUFFIX_PATTERN)}, '') || {decoded_suffix}"
    return f"coalesce(IF(contains({file_key}, 'escaped='), {unescaped}, NULL), {path})"


def with_sequence_ids(lines_df: DataFrame) -> DataFrame:
    """Add a `_serial` column recording the read order within each task, for use by `add_line_numbers`."""
    return derive(lines_df, _serial="monotonically_increasing_id()")


def add_line_numbers(lines_df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Checkpoint rows derived from `LandingFolder.lines`, then add a per-object `line_number` and a global `line_id`.

    Sequence IDs are consecutive within a file split, so only one summary row per split needs sorting.
    The lines themselves are never sorted.
    """
    lines_df = checkpoint(lines_df, partition_by)
    split_keys = ["_file", "_offset"]
    splits_df = summarise(
        lines_df,
        ["object_key", *split_keys],
        line_count="count(*)",
        last_serial="max(_serial)",
    )
    # Sentinel lines (negative offset) sort after all part files of their object.
    order_by = ["object_key", "is_ending", *split_keys]
    cumulative_df = with_running_sum(
        derive(splits_df, is_ending="_offset < 0"),
        [],
        order_by,
        "line_count",
        "last_id",
    )
    shifts_df = project(
        cumulative_df,
        *split_keys,
        _id_shift="last_id - last_serial",
        _number_shift="last_id - last_serial - min(last_id - line_count) OVER (PARTITION BY object_key)",
    )
    joined_df = join_dimension(lines_df, checkpoint(shifts_df), split_keys, "inner")
    output_columns = [
        column for column in lines_df.columns if not column.startswith("_")
    ]
    return project(
        joined_df,
        *output_columns,
        line_id="_serial + _id_shift",
        line_number="_serial + _number_shift",
    )

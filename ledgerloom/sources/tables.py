"""Read access to source tables by name."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerloom.errors import InvalidRequest
from ledgerloom.session import configure_session, scale_shuffle_partitions
from ledgerloom.sources.files import Folder, escape_glob
from ledgerloom.sources.schemas import SOURCE_SCHEMAS
from ledgerloom.sources.spans import Span, filter_by_ranges


class Tables(Protocol):
    """The input interface for jobs, implemented by `ParquetFolder` and by `TableStore` snapshots."""

    spark: SparkSession

    def read(self, name: str, *spans: Span) -> DataFrame:
        """Read the table, optionally filtered to rows within any of the spans."""

    def exists(self, name: str) -> bool: ...

    def columns(self, name: str) -> list[str]:
        """Return the column names actually present in the stored table."""

    def size_of(self, name: str) -> int:
        """Return the total size of the table's files in bytes."""

    def epoch(self, name: str) -> str:
        """Return an identifier that is stable as long as rows are only appended or expired."""

    def expired_before(self, name: str) -> str | None:
        """Return the latest load-time cutoff at which retention deleted rows, as an ISO timestamp."""


class ParquetFolder:
    """Read-only source tables, each stored as a NAME.parquet file or folder and assumed to be append-only."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = configure_session(spark)
        self.folder = Folder(spark, path)

    def uri_of(self, name: str) -> str:
        return self.folder.uri_of(f"{name}.parquet")

    def schema(self, name: str) -> StructType:
        """Return the table's declared schema."""
        return StructType.fromDDL(SOURCE_SCHEMAS[name])

    def read(self, name: str, *spans: Span) -> DataFrame:
        scale_shuffle_partitions(self.spark, self.size_of(name))
        return filter_by_ranges(
            self.spark.read.schema(SOURCE_SCHEMAS[name]).parquet(
                escape_glob(self.uri_of(name))
            ),
            spans,
        )

    def read_as_stored(self, name: str) -> DataFrame:
        """Read the table with its file schema, which can differ from the declared one for manually created tables."""
        return self.spark.read.parquet(escape_glob(self.uri_of(name)))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream the table's rows as new files arrive."""
        reader = self.spark.readStream.schema(SOURCE_SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        path = f"{name}.parquet"
        # File streams require a folder or a glob, so wrap a single file in a glob that matches only that file.
        return reader.parquet(
            self.folder.pattern_of(
                path if self.folder.is_folder(path) else f"{{{path}}}"
            )
        )

    def size_of(self, name: str) -> int:
        if not self.exists(name):
            raise InvalidRequest(f"no table {name!r} in {self.folder.uri}")
        return self.folder.size_of(f"{name}.parquet")

    def epoch(self, name: str) -> str:
        return self.uri_of(name)

    def expired_before(self, name: str) -> None:
        return None

    def exists(self, name: str) -> bool:
        return self.folder.exists(f"{name}.parquet")

    def columns(self, name: str) -> list[str]:
        return self.read_as_stored(name).columns

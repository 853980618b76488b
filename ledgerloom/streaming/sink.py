"""Streaming sink that applies each micro-batch to a table store exactly once."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerloom.operators.frames import from_rows
from ledgerloom.session import scratch_scope
from ledgerloom.sources.store import TableStore, Transaction


def empty_batch_like(stream_df: DataFrame) -> DataFrame:
    """Return an empty batch DataFrame with the stream's schema, for inferring output schemas."""
    return from_rows(stream_df.sparkSession, [], stream_df.schema.toDDL())


@dataclass(frozen=True)
class StoreSink:
    """Table store sink. Without a trigger `interval` such as '1 minute', it processes available data and stops.

    Each stream keeps its Spark checkpoint inside the store, so it resumes wherever that store left off. A
    micro-batch writes only its own changes. Schedule `compact` alongside a long-running stream to merge them.
    """

    store: TableStore
    interval: str | None = None

    def create(self, table_schemas: Mapping[str, str | StructType]) -> None:
        """Create any missing tables so they can be read before the first row arrives."""
        with self.store.transaction() as transaction:
            for table, schema in table_schemas.items():
                transaction.create_if_missing(table, schema)

    def merge(
        self,
        stream_df: DataFrame,
        stream_name: str,
        merge_batch: Callable[[Transaction, DataFrame], None],
    ) -> StreamingQuery:
        """Apply each micro-batch and commit its batch ID in one transaction, so replayed batches are skipped."""

        def apply_once(batch_df: DataFrame, batch_id: int) -> None:
            # Include the query ID: a new checkpoint resets the batch IDs but also gets a new query ID.
            progress_key = f"stream:{stream_name}:{self.store.spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"
            with self.store.transaction() as transaction:
                if batch_id > transaction.marks.get(progress_key, -1):
                    merge_batch(transaction, batch_df)
                    transaction.marks[progress_key] = batch_id

        return self.start(stream_df, stream_name, apply_once)

    def upsert(
        self, aggregated_df: DataFrame, table: str, key_cols: list[str]
    ) -> StreamingQuery:
        """Upsert the results of a streaming aggregation into a table. Writes are idempotent."""

        def upsert_batch(batch_df: DataFrame, _: int) -> None:
            with self.store.transaction() as transaction:
                transaction.upsert(table, batch_df, key_cols)

        self.create({table: aggregated_df.schema})
        return self.start(aggregated_df, table, upsert_batch)

    def start(
        self,
        stream_df: DataFrame,
        stream_name: str,
        process_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Call `process_batch` on every micro-batch. The last batch may be replayed after a restart."""

        def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                process_batch(batch_df, batch_id)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.foreachBatch(process_with_cleanup)
            .outputMode("update")
            .option(
                "checkpointLocation",
                self.store.folder.uri_of(f"_streams/{stream_name}"),
            )
            .trigger(**trigger)
            .start()
        )

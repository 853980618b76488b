"""Raw table maintenance: retention, repair and migration. Each is a single commit and leaves landing files intact."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ledgerloom.domains import (
    ACCOUNTS,
    CUSTOMERS,
    KYC_APPLICATIONS,
    LEDGER_DOMAINS,
    MERCHANTS,
    PRODUCT_EVENTS,
    TRANSACTIONS,
    Domain,
)
from ledgerloom.errors import CheckFailed, InvalidRequest
from ledgerloom.functions.sql import as_utc, literal, total
from ledgerloom.ingest.envelopes import RECORD_KEY
from ledgerloom.operators.frames import derive, from_rows, project, summarise, union_all
from ledgerloom.operators.joins import join_dimension
from ledgerloom.operators.schema import conform_to_schema
from ledgerloom.quality.raw_reports import duplicate_records
from ledgerloom.session import checkpoint, run_concurrently
from ledgerloom.sources.schemas import RAW_TABLES, SOURCE_SYSTEM, raw_schema
from ledgerloom.sources.spans import Span
from ledgerloom.sources.store import TARGET_FILE_BYTES, StoreVersion, TableStore
from ledgerloom.sources.tables import ParquetFolder

RETENTION_DAYS = {
    TRANSACTIONS: 7,
    PRODUCT_EVENTS: 7,
    KYC_APPLICATIONS: 14,
    CUSTOMERS: 30,
    ACCOUNTS: 30,
    MERCHANTS: 30,
}


def apply_retention(
    store: TableStore,
    now: datetime,
    dry_run: bool = False,
    retention_days: Mapping[Domain, int] = RETENTION_DAYS,
) -> DataFrame:
    """Delete rows whose `loaded_at` is past their table's retention period. A dry run only reports the counts."""
    with store.transaction() as transaction:

        def expire_rows(domain: Domain) -> DataFrame:
            table = domain.raw_table
            days = retention_days[domain]
            cutoff = as_utc(now) - timedelta(days=days)
            is_expired = f"loaded_at < {literal(cutoff)}"
            deleted_count_expr = (
                f"count_if({is_expired})"
                if dry_run
                else f"{transaction.expire(table, cutoff)}L"
            )
            return summarise(
                transaction.read(table),
                table_name=literal(table),
                retention_days=literal(days),
                rows_deleted=deleted_count_expr,
                rows_kept=f"count_if(NOT {is_expired})",
                oldest_kept_loaded_at=f"min(IF({is_expired}, NULL, loaded_at))",
            )

        return union_all(run_concurrently(store.spark, expire_rows, retention_days))


def keep_single_batch(store: TableStore, batch_id: str) -> DataFrame:
    """Delete all rows outside the given batch from the raw customer, account and transaction tables."""
    with store.transaction() as transaction:

        def delete_other_batches(domain: Domain) -> DataFrame:
            deleted_count = transaction.delete(
                domain.raw_table, f"batch_id IS DISTINCT FROM {literal(batch_id)}"
            )
            return summarise(
                transaction.read(domain.raw_table),
                table_name=literal(domain.raw_table),
                rows_deleted=f"{deleted_count}L",
                rows_kept="count(*)",
                batches_left="count(DISTINCT batch_id)",
            )

        return union_all(
            run_concurrently(store.spark, delete_other_batches, LEDGER_DOMAINS)
        )


def withdraw(
    store: TableStore, batch_id: str | None = None, day: date | None = None
) -> DataFrame:
    """Delete one batch or one day from all six raw tables, and return the deleted row count per table.

    Rows are matched on `batch_id` or `dt` only. Other date partitions are neither read nor rewritten.
    """
    if (batch_id is None) == (day is None):
        raise InvalidRequest("give either a batch id or a day")
    span = Span("dt", day, day) if day else Span("batch_id", batch_id, batch_id)
    with store.transaction() as transaction:
        counts = run_concurrently(
            store.spark,
            lambda table: (table, transaction.delete(table, span)),
            RAW_TABLES,
        )
    return from_rows(store.spark, counts, "table_name string, rows_deleted bigint")


def remove_duplicates(store: TableStore) -> DataFrame:
    """Deduplicate the raw tables by source object and hash, keeping the earliest loaded row.

    Returns the deleted rows with their `kept_id`. Raises `CheckFailed` without committing if duplicates remain.
    """
    with store.transaction() as transaction:

        def deduplicate_table(table: str) -> DataFrame:
            raw_df = transaction.read(table).select("id", "loaded_at", *RECORD_KEY)
            counts_df = summarise(
                raw_df,
                RECORD_KEY,
                copies="count(*)",
                kept_id="min(struct(loaded_at, id)).id",
            )
            duplicates_df = join_dimension(
                raw_df, counts_df.filter("copies > 1"), RECORD_KEY, "inner"
            )
            to_delete_df = checkpoint(duplicates_df.filter("id <> kept_id"))
            if object_key_span := Span.of(to_delete_df, "source_object_key"):
                transaction.delete_matching(
                    table, to_delete_df.select("id"), object_key_span
                )
            return to_delete_df.selectExpr(
                f"{literal(table)} AS table_name", "id", *RECORD_KEY, "kept_id"
            )

        deleted_df = union_all(
            run_concurrently(store.spark, deduplicate_table, RAW_TABLES)
        )
        if not duplicate_records(transaction).isEmpty():
            raise CheckFailed("some records are stored twice under one id")
    return deleted_df


def migrate_raw_table(store: TableStore, domain: Domain, now: datetime) -> DataFrame:
    """Add any missing envelope columns to a legacy raw table, and return the table.

    Raises `CheckFailed` without committing if a required column would contain nulls.
    """
    envelope_schema = StructType.fromDDL(raw_schema(domain))
    nullable_columns = {
        domain.id_field,
        *(("dt", "batch_id") if domain is CUSTOMERS else ()),
    }
    with store.transaction() as transaction:
        legacy_df = transaction.read(domain.raw_table)
        extra_fields = [
            field
            for field in legacy_df.schema
            if field.name not in envelope_schema.names
        ]
        defaults = {"source_system": literal(SOURCE_SYSTEM), "loaded_at": literal(now)}
        migrated_df = conform_to_schema(
            legacy_df, StructType([*envelope_schema, *extra_fields]), defaults
        )
        null_counts = {
            col: f"count_if({col} IS NULL)"
            for col in envelope_schema.names
            if col not in nullable_columns
        }
        null_columns = [
            col
            for col, count in summarise(migrated_df, **null_counts)
            .first()
            .asDict()
            .items()
            if count
        ]
        if null_columns:
            raise CheckFailed(
                f"{domain.raw_table} would have nulls in {', '.join(null_columns)}"
            )
        return (
            legacy_df
            if migrated_df is legacy_df
            else transaction.replace(domain.raw_table, migrated_df)
        )


def adopt_tables(
    source: ParquetFolder, store: TableStore, names: Iterable[str]
) -> None:
    """Import the Parquet tables that are not yet in the store, partitioning raw tables by day.

    Each table keeps its existing schema. Use `migrate_raw_table` afterwards if it differs from the declared schema.
    """
    with store.transaction() as transaction:

        def import_table(name: str) -> None:
            df = source.read_as_stored(name)
            transaction.replace(
                name, df.hint("rebalance", "dt") if "dt" in df.columns else df
            )

        run_concurrently(
            store.spark,
            import_table,
            [name for name in names if not transaction.exists(name)],
        )


def compact_tables(
    store: TableStore,
    names: Iterable[str] | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
    first_day: date | None = None,
    last_day: date | None = None,
) -> None:
    """Compact the upserts and small files of the named tables (default: all) without changing their data.

    Raw tables are compacted within each date partition, limited to the date range if one is given.
    """
    if target_bytes < 1:
        raise InvalidRequest("the target size must be positive")
    date_span = Span("dt", first_day, last_day) if first_day or last_day else None
    with store.transaction() as transaction:
        tables = transaction.names() if names is None else names
        run_concurrently(
            store.spark,
            lambda name: transaction.compact(name, target_bytes, date_span),
            tables,
        )


def raw_partition_stats(before: StoreVersion, after: StoreVersion) -> DataFrame:
    """Return row statistics for each raw table date partition in `after`, with file counts for both versions."""
    file_counts = [
        (table, day, version is after, part["files"])
        for version in (before, after)
        for table in RAW_TABLES
        for part in version.parts(table).values()
        for day in part.get("extents", {}).get("dt", [])[:1]
    ]
    schema = "table_name string, dt string, is_after boolean, files bigint"
    file_counts_df = derive(from_rows(after.spark, file_counts, schema), dt="date(dt)")
    dfs = [
        project(
            after.read(name), "dt", "batch_id", "id", "payload", table_name=f"'{name}'"
        )
        for name in RAW_TABLES
    ]
    return summarise(
        union_all([*dfs, file_counts_df], fill_missing=True),
        ["table_name", "dt"],
        row_count="count(id)",
        batch_count="count(DISTINCT batch_id)",
        payload_characters="sum(length(payload))",
        min_id="min(id)",
        max_id="max(id)",
        files_before=total("files", "NOT is_after"),
        files_after=total("files", "is_after"),
    )

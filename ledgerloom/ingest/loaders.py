"""Loaders that ingest landing zone objects into the raw tables.

Every loader commits once, so an interrupted run leaves no partial writes, and skips or replaces existing records,
so it is safe to rerun. Every attempt to load an object, successful or not, is recorded in the ingestion log.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from ledgerloom.domains import CUSTOMERS, DOMAINS, Domain
from ledgerloom.errors import InvalidRequest
from ledgerloom.functions.payload import text
from ledgerloom.functions.sql import comma_join, literal, matches, is_in
from ledgerloom.ingest.envelopes import (
    Envelope,
    append_records,
    prepare_lines,
    wrap_in_envelope,
)
from ledgerloom.models.graph import Models
from ledgerloom.operators.frames import derive, project, summarise, union_all
from ledgerloom.operators.joins import semi_join_parent
from ledgerloom.plans.winners import CUSTOMER_IDS
from ledgerloom.quality.integrity import (
    batch_integrity,
    create_batch_ids_df,
    batch_verdicts,
)
from ledgerloom.session import checkpoint, run_concurrently
from ledgerloom.sources.landing import (
    BATCH_KEY,
    Batch,
    LandingFolder,
    batch_pattern,
    add_line_numbers,
    parse_object_key,
    with_key_parts,
)
from ledgerloom.sources.schemas import RAW_TABLES, SOURCE_SYSTEM
from ledgerloom.sources.spans import Span
from ledgerloom.sources.store import TableStore, Transaction

INGESTION_LOG = "ingestion_log"
BATCH_INTEGRITY = "batch_integrity"
BATCH_VERDICTS = "batch_verdicts"

LATEST = "latest"


@dataclass(frozen=True)
class LoadResult:
    appended: DataFrame
    log: DataFrame

    @property
    def refused(self) -> DataFrame:
        """Return each rejected object with an error message identifying its first invalid line."""
        return self.log.filter("status = 'failed'").selectExpr(
            "source_object_key", "error_message"
        )


def ingest_folder(
    store: TableStore,
    landing: LandingFolder,
    domain: Domain | None = None,
    loaded_at: datetime | None = None,
) -> LoadResult:
    """Backfill from all objects, or from those of one domain. An invalid line rejects its entire object."""
    with store.transaction() as transaction:
        return load_folder(transaction, landing, domain, loaded_at)


def load_folder(
    transaction: Transaction,
    landing: LandingFolder,
    domain: Domain | None,
    loaded_at: datetime | None,
) -> LoadResult:
    """Run the `ingest_folder` load within an existing transaction."""
    started_at = datetime.now(UTC)
    lines = add_line_numbers(
        prepare_lines(landing.all_lines(domain.name if domain else "")), "domain"
    )
    objects = checkpoint(_validate_objects(lines))
    return _load_objects(
        transaction,
        lines,
        objects,
        Envelope(landing.origin, loaded_at or started_at),
        started_at,
    )


def ingest_batches(
    store: TableStore,
    landing: LandingFolder,
    batch: Batch | None = None,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Load one batch, or every batch, atomically into all six tables and store its integrity counts.

    Returns six rows per batch, one per table, with the batch's status: loaded, incomplete or invalid.
    """
    started_at = datetime.now(UTC)
    envelope = Envelope(
        landing.origin,
        loaded_at or started_at,
        surrogate_ids=True,
        records_name_batch=True,
    )
    lines, objects, valid_batch_ids = _read_batches(landing, batch)
    with store.transaction() as transaction:
        result = _load_objects(transaction, lines, objects, envelope, started_at)
        if not valid_batch_ids.isEmpty():
            customers = CUSTOMER_IDS.catch_up(transaction, Models(transaction))
            transaction.upsert(
                BATCH_INTEGRITY,
                batch_integrity(transaction, valid_batch_ids, customers),
                ["batch_id"],
            )

    explode_domains = f"explode(array({comma_join(literal(domain.name) for domain in DOMAINS)})) AS domain"
    expected = objects.selectExpr(*BATCH_KEY, "batch_status", explode_domains)
    actual = objects.join(
        result.log.selectExpr("source_object_key AS object_key", "rows_inserted"),
        "object_key",
    )
    return summarise(
        union_all([actual, expected], fill_missing=True),
        [*BATCH_KEY, "'raw_' || domain AS table_name", "batch_status AS status"],
        rows_read="coalesce(sum(record_count), 0)",
        rows_inserted="coalesce(sum(rows_inserted), 0)",
    )


def reload_batches(
    store: TableStore,
    landing: LandingFolder,
    batch: Batch | None = None,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Overwrite the raw table rows of each valid batch, matched by batch id. Other batches are left unchanged.

    Returns the row counts before and after, per table and batch id, for the given batch or else for all batches.
    """
    started_at = datetime.now(UTC)
    envelope = Envelope(landing.origin, loaded_at or started_at, surrogate_ids=True)
    lines, objects, valid_batch_ids = _read_batches(landing, batch)
    before = store.current()
    with store.transaction() as after:
        if span := Span.of(valid_batch_ids, "batch_id"):
            run_concurrently(
                store.spark,
                lambda table: after.delete_matching(table, valid_batch_ids, span),
                RAW_TABLES,
            )
        _load_objects(after, lines, objects, envelope, started_at, skip_stored=False)

    batch_filters = [Span("batch_id", batch.batch_id, batch.batch_id)] if batch else []
    rows = union_all(
        project(
            version.read(table, *batch_filters),
            "batch_id",
            table_name=f"'{table}'",
            is_old=is_old,
        )
        for version, is_old in ((before, "true"), (after, "false"))
        for table in RAW_TABLES
        if version.exists(table)
    )
    count_exprs = {
        "rows_before": "count_if(is_old)",
        "rows_after": "count_if(NOT is_old)",
    }
    row_counts = summarise(rows, ["table_name", "batch_id"], **count_exprs)
    flagged_counts = row_counts.join(
        derive(valid_batch_ids, is_sound="true"), "batch_id", "left"
    )
    return project(
        flagged_counts,
        "table_name",
        "batch_id",
        *count_exprs,
        replaced="is_sound IS NOT NULL",
    )


def ingest_objects(
    store: TableStore,
    landing: LandingFolder,
    requested: Mapping[Domain, str],
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Load one object per domain, specified by its key or as `LATEST`, and upsert the verdict for its batch.

    The objects are committed atomically, so child records are never visible before their parents. Returns one row per
    object, with the row counts of its table and batch after the load.
    """
    started_at = datetime.now(UTC)
    resolved = run_concurrently(
        store.spark,
        lambda domain: _resolve_object_key(landing, domain, requested[domain]),
        requested,
    )
    keys = [key for key in resolved if key]
    folder_lines = landing.lines([key.rpartition("/")[0] for key in keys])
    lines = add_line_numbers(
        prepare_lines(folder_lines.filter(is_in("object_key", keys))), "domain"
    )
    objects = checkpoint(_validate_objects(lines))
    with store.transaction() as transaction:
        result = _load_objects(
            transaction,
            lines,
            objects,
            Envelope(landing.origin, loaded_at or started_at),
            started_at,
        )
        batch_ids = {
            domain: batch.batch_id for domain, batch in map(parse_object_key, keys)
        }
        verdicts = batch_verdicts(
            transaction, create_batch_ids_df(store.spark, batch_ids.values())
        )
        transaction.upsert(BATCH_VERDICTS, verdicts, ["batch_id"])

    row_counts = union_all(
        summarise(
            transaction.read(domain.raw_table),
            domain=f"'{domain.name}'",
            target_table=f"'{domain.raw_table}'",
            table_rows="count(*)",
            batch_rows=f"count_if(batch_id = {literal(batch_ids.get(domain.name))})",
        )
        for domain in requested
    )
    return result.log.join(row_counts, "target_table").selectExpr(
        "domain",
        "source_object_key AS object_key",
        *BATCH_KEY,
        "status",
        "rows_read",
        "rows_inserted",
        "table_rows",
        "batch_rows",
    )


def ingest_customers(
    store: TableStore, landing: LandingFolder, loaded_at: datetime | None = None
) -> DataFrame:
    """Load every customers object, including manual uploads whose records have a legacy id field or no id.

    Returns this run's log rows, with the number of distinct customers that each object added.
    """
    started_at = datetime.now(UTC)
    customer_lines = landing.all_lines(CUSTOMERS.name).filter(
        "endswith(object_key, '/customers.jsonl')"
    )
    is_valid_id = matches("any_id", CUSTOMERS.id_pattern())
    validated_lines = derive(
        prepare_lines(
            customer_lines, any_id=text("customer_id", "id", "customer_uuid")
        ),
        domain=literal(CUSTOMERS.name),
        business_id="any_id",
        problem=f"""CASE WHEN payload IS NULL AND NOT is_blank THEN 'bad_json'
                         WHEN NOT {is_valid_id} THEN 'bad_customer_id' END""",
    )
    lines = add_line_numbers(validated_lines)
    objects = checkpoint(_validate_objects(lines))
    with store.transaction() as transaction:
        result = _load_objects(
            transaction,
            lines,
            objects,
            Envelope(landing.origin, loaded_at or started_at),
            started_at,
        )

    # Records without an id use their hash as `raw_id`.
    records_with_id = result.appended.filter("raw_id <> raw_record_hash")
    customer_counts = summarise(
        records_with_id, ["source_object_key"], customers="count(DISTINCT raw_id)"
    )
    return result.log.join(customer_counts, "source_object_key", "left").selectExpr(
        "source_object_key",
        *BATCH_KEY,
        "status",
        "rows_read",
        "rows_inserted",
        "rows_skipped",
        "coalesce(customers, 0) AS customers_inserted",
        "error_message",
    )


def _validate_objects(lines: DataFrame) -> DataFrame:
    """Return one row per object. `error_message` reports its first invalid line, or is null if it can be loaded."""
    return summarise(
        lines,
        ["object_key", "domain", *BATCH_KEY],
        rows_read="count_if(NOT is_blank)",
        record_count="count_if(verdict = 'ok')",
        error_message="""min_by('line ' || line_number || ': ' || problem, line_number)
                         FILTER (WHERE problem IS NOT NULL)""",
    )


def _read_batches(
    landing: LandingFolder, batch: Batch | None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the lines, the objects with their batch's validation status, and the ids of the valid batches."""
    lines = add_line_numbers(
        prepare_lines(landing.lines([batch_pattern(batch)])).filter(
            "domain IS NOT NULL"
        ),
        "domain",
    )
    batch_window = f"OVER (PARTITION BY {comma_join(BATCH_KEY)})"
    validated_objects = derive(
        _validate_objects(lines),
        batch_status=f"""CASE WHEN count_if(rows_read > 0) {batch_window} < {len(DOMAINS)} THEN 'incomplete'
                              WHEN count(error_message) {batch_window} > 0 THEN 'invalid'
                              ELSE 'loaded' END""",
    )
    error_expr = (
        "coalesce(error_message, 'the batch is ' || nullif(batch_status, 'loaded'))"
    )
    objects = checkpoint(derive(validated_objects, error_message=error_expr))
    if batch and objects.isEmpty():
        raise InvalidRequest(
            f"nothing has landed for batch {batch.batch_id} of {batch.dt}"
        )
    return (
        lines,
        objects,
        objects.filter("batch_status = 'loaded'").select("batch_id").distinct(),
    )


def _resolve_object_key(landing: LandingFolder, domain: Domain, key: str) -> str | None:
    """Return the key to load. `LATEST` is the most recently uploaded object, which may not be in the newest batch."""
    if key == LATEST:
        candidates = with_key_parts(landing.files(f"{domain.name}/")).filter(
            "domain IS NOT NULL"
        )
        return candidates.selectExpr(
            "max(struct(last_modified, object_key)).object_key"
        ).first()[0]
    if parse_object_key(key)[0] != domain.name:
        raise InvalidRequest(f"{key!r} isn't an object of {domain.name}")
    if (
        landing.files(key.rpartition("/")[0] + "/")
        .filter(f"object_key = {literal(key)}")
        .isEmpty()
    ):
        raise InvalidRequest(f"{key!r} is missing")
    return key


def _load_objects(
    transaction: Transaction,
    lines: DataFrame,
    objects: DataFrame,
    envelope: Envelope,
    started_at: datetime,
    skip_stored: bool = True,
) -> LoadResult:
    """Append the records of the objects that have no `error_message`, and log every object."""
    valid_lines = semi_join_parent(
        lines.filter("NOT is_blank"),
        objects.filter("error_message IS NULL"),
        ["object_key"],
    )
    appended = append_records(
        transaction, wrap_in_envelope(valid_lines, envelope), skip_stored
    )
    insert_counts = summarise(
        appended, ["source_object_key AS object_key"], inserted="count(*)"
    )
    log_entries = project(
        objects.join(insert_counts, "object_key", "left"),
        source_system=literal(SOURCE_SYSTEM),
        source_bucket=literal(envelope.bucket),
        source_object_key="object_key",
        target_table="'raw_' || domain",
        dt="dt",
        batch_id="batch_id",
        rows_read="rows_read",
        rows_inserted="coalesce(inserted, 0)",
        rows_skipped="nvl2(error_message, 0, rows_read - coalesce(inserted, 0))",
        status="nvl2(error_message, 'failed', 'success')",
        error_message="error_message",
        started_at=literal(started_at),
        finished_at=literal(datetime.now(UTC)),
    )
    return LoadResult(appended, transaction.append(INGESTION_LOG, log_entries))

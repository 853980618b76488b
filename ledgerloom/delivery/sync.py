"""Send pending events and log the results. An event stays pending until an attempt is logged as successful."""

import math
import re
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ledgerloom.delivery.payloads import get_pending_events, with_payloads
from ledgerloom.delivery.receivers import ACCEPTED, Receiver, Request
from ledgerloom.errors import CheckFailed, CommitConflict, InvalidRequest
from ledgerloom.functions.sql import literal
from ledgerloom.functions.times import floor_to_second
from ledgerloom.models.graph import MODELS
from ledgerloom.operators.frames import from_rows, project, summarise, union_all
from ledgerloom.operators.sequences import with_row_number
from ledgerloom.plans.warehouse import refresh_tables
from ledgerloom.session import checkpoint, create_scratch_folder
from ledgerloom.sources.files import escape_glob
from ledgerloom.sources.schemas import SOURCE_SCHEMAS
from ledgerloom.sources.store import TableStore
from ledgerloom.sources.tables import Tables

SYNC_LOG = "sync_log"
MAX_LOGGED_BODY = 2000
MAX_COMMIT_ATTEMPTS = 5

PRODUCT_TABLES = (
    "stg_customers",
    "stg_accounts",
    "stg_transactions",
    "stg_product_events",
    "stg_kyc_applications",
    "customer_kyc_status",
    "kyc_funnel",
    "daily_user_activity",
)
PRODUCT_MARTS = (
    "daily_active_users",
    "daily_product_activity",
    "customer_activation",
    "events_export",
)

_TABLE_NAME_PATTERN = re.compile(r"(?!\d)\w+(\.(?!\d)\w+)?", re.ASCII)


@dataclass(frozen=True)
class Delivery:
    """Destination, event selection and batching settings for delivery."""

    receiver: Receiver
    start: datetime
    export_table: str = "marts.events_export"
    request_size: int = 2000
    # Maximum number of concurrent requests. Defaults to one per cluster core.
    senders: int | None = None
    # Backlog requests per log commit, which bounds how many can be sent twice after an interruption.
    requests_per_commit: int = 250

    def __post_init__(self) -> None:
        if not _TABLE_NAME_PATTERN.fullmatch(self.export_table):
            raise InvalidRequest(
                f"export table {self.export_table!r} isn't one or two plain identifiers"
            )
        if self.request_size < 1 or self.requests_per_commit < 1:
            raise InvalidRequest("requests and commits must hold at least one event")


def run_hourly_sync(
    sources: Tables,
    store: TableStore,
    config: Delivery,
    now: datetime | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Refresh the product models, then send the oldest pending events in a single request.

    The export table can be a warehouse model or any table in the session catalog. Returns the log rows
    written or, in a dry run, the payloads that would have been sent.
    """
    models = refresh_tables(sources, store, PRODUCT_TABLES, full_refresh=False)
    models.register_views(PRODUCT_MARTS)
    model_name = config.export_table.removeprefix("marts.")
    export_df = (
        models.get(model_name)
        if model_name in MODELS
        else store.spark.table(config.export_table)
    )
    pending_df = get_pending_events(export_df, read_log(store), config.start)
    batch_df = pending_df.orderBy("event_time", "insert_id").limit(config.request_size)
    if dry_run:
        return with_payloads(batch_df)
    responses_df = checkpoint(
        _send_requests(project(batch_df, "*", request_number="1L"), config.receiver)
    )
    return _upsert_sync_log(store, responses_df, config, now)


def send_backlog(
    pending_df: DataFrame,
    store: TableStore,
    config: Delivery,
    now: datetime | None = None,
) -> DataFrame:
    """Batch all pending events oldest first, send the requests concurrently, and return each event's result."""
    request_size = config.request_size
    requests_per_commit = config.requests_per_commit
    queue_df = project(
        with_row_number(pending_df, [], ["event_time", "insert_id"], "place"),
        *pending_df.columns,
        request_number=f"(place - 1) DIV {request_size} + 1",
        position=f"int((place - 1) % {request_size} + 1)",
    )
    request_count = max(math.ceil(queue_df.count() / request_size), 1)
    if request_count > requests_per_commit:
        queue_df = checkpoint(queue_df)
    num_partitions = min(
        config.senders or store.spark.sparkContext.defaultParallelism,
        request_count,
        requests_per_commit,
    )
    responses_dir = create_scratch_folder(store.spark, "answers")
    for offset in range(0, request_count, requests_per_commit):
        batch_df = queue_df.filter(
            f"request_number > {offset} AND request_number <= {offset + requests_per_commit}"
        )
        sent_df = _send_requests(
            batch_df.repartition(num_partitions, "request_number"), config.receiver
        )
        sent_df.write.parquet(f"{responses_dir}/{offset}")
        _upsert_sync_log(
            store,
            store.spark.read.schema(sent_df.schema).parquet(
                escape_glob(f"{responses_dir}/{offset}")
            ),
            config,
            now,
        )
    return store.spark.read.schema(sent_df.schema).parquet(
        f"{escape_glob(responses_dir)}/*"
    )


def retry_failed(
    export_df: DataFrame,
    store: TableStore,
    config: Delivery,
    now: datetime | None = None,
) -> DataFrame:
    """Retry previously attempted pending events, then reconcile the export with the sync log.

    An event's `state` is orphaned if it is only in the log, untried if only in the export, otherwise delivered or failed.
    """
    export_df = checkpoint(export_df)
    failed_df = get_pending_events(export_df, read_log(store), config.start).filter(
        "was_retry"
    )
    sent_df = send_backlog(failed_df, store, config, now)
    events_df = project(
        export_df, "insert_id", exported_name="event_name", is_exported="true"
    )
    joined_df = events_df.join(
        project(read_log(store), "*", is_logged="true"), "insert_id", "full"
    )
    return project(
        joined_df.join(
            sent_df.select("insert_id", "request_number"), "insert_id", "left"
        ),
        "insert_id",
        event_name="coalesce(exported_name, event_name)",
        state="""CASE WHEN is_exported IS NULL THEN 'orphaned'
                      WHEN is_logged IS NULL THEN 'untried'
                      WHEN sync_status = 'success' THEN 'delivered'
                      ELSE 'failed' END""",
        resent="request_number IS NOT NULL",
        response_code="response_code",
        response_body="response_body",
    )


def require_accepted(sent_df: DataFrame) -> None:
    """Raise `CheckFailed` unless the receiver accepted every event."""
    if failed_count := sent_df.filter(
        f"response_code IS DISTINCT FROM {ACCEPTED}"
    ).count():
        raise CheckFailed(f"{failed_count} events weren't accepted")


def read_log(store: TableStore) -> DataFrame:
    """Read the sync log, or return an empty DataFrame if no delivery has created it yet."""
    version = store.current()
    if version.exists(SYNC_LOG):
        return version.read(SYNC_LOG)
    return from_rows(store.spark, [], SOURCE_SCHEMAS[SYNC_LOG])


def status_report(log_df: DataFrame, start: datetime) -> DataFrame:
    """Summarise logged events since `start`: counts by status, delivered counts by name, and the delivered time range."""
    sections_expr = "stack(3, 'status', sync_status, 'event', event_name, 'window', 'success') AS (section, label)"
    stacked_df = log_df.filter(f"event_time >= {literal(start)}").selectExpr(
        "event_time", "sync_status", sections_expr
    )
    filtered_df = stacked_df.filter("section = 'status' OR sync_status = 'success'")
    # Include the window row even when no events have been delivered.
    empty_window_df = from_rows(
        log_df.sparkSession, [("window", "success")], "section string, label string"
    )
    return summarise(
        union_all([filtered_df, empty_window_df], fill_missing=True),
        ["section", "label"],
        event_count="count(event_time)",
        first_event_time="min(event_time)",
        last_event_time="max(event_time)",
    )


def _send_requests(events_df: DataFrame, receiver: Receiver) -> DataFrame:
    """Send each request to the receiver. Materialize the result immediately: recomputing it resends the requests."""

    def send_request(batch: pa.Table) -> pa.Table:
        batch = batch.sort_by([("event_time", "ascending"), ("insert_id", "ascending")])
        try:
            code, body = receiver(
                Request(
                    batch["payload"].to_pylist(), batch["request_number"][0].as_py()
                )
            )
            code, body = pa.scalar(code, pa.int32()).as_py(), str(body or "")
        except Exception as error:
            code, body = None, str(error)
        if len(body) > MAX_LOGGED_BODY:
            body = f"{body[:MAX_LOGGED_BODY]}...(truncated)"
        return (
            batch.drop_columns("payload")
            .append_column("response_code", pa.array([code] * len(batch), pa.int32()))
            .append_column(
                "response_body",
                pa.array([body.encode(errors="replace")] * len(batch), pa.string()),
            )
        )

    requests_df = with_payloads(events_df)
    output_fields = [
        *requests_df.drop("payload").schema,
        *StructType.fromDDL("response_code int, response_body string"),
    ]
    return requests_df.groupBy("request_number").applyInArrow(
        send_request, StructType(output_fields)
    )


def _upsert_sync_log(
    store: TableStore, responses_df: DataFrame, config: Delivery, now: datetime | None
) -> DataFrame:
    updates_df = project(
        responses_df,
        "insert_id",
        "event_name",
        "distinct_id",
        "source_event_id",
        event_time=floor_to_second("event_time"),
        export_table=literal(config.export_table),
        sync_status=f"IF(response_code = {ACCEPTED}, 'success', 'failed')",
        response_code="response_code",
        response_body="response_body",
        synced_at=literal(now or datetime.now(UTC)),
    )
    # Retry on conflict: these events were already sent, so they must be logged even if another sender commits first.
    for attempts_left in reversed(range(MAX_COMMIT_ATTEMPTS)):
        try:
            with store.transaction() as transaction:
                return transaction.upsert(SYNC_LOG, updates_df, ["insert_id"])
        except CommitConflict:
            if not attempts_left:
                raise

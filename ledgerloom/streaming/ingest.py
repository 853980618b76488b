"""Streaming ingestion of landing data. Lines are validated individually, so an invalid line doesn't block its object."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.domains import DOMAINS
from ledgerloom.functions.sql import comma_join
from ledgerloom.ingest.envelopes import (
    Envelope,
    append_records,
    prepare_lines,
    wrap_in_envelope,
)
from ledgerloom.operators.frames import derive, project, summarise, union_all
from ledgerloom.operators.sequences import with_row_number
from ledgerloom.session import checkpoint
from ledgerloom.sources.landing import (
    LandingFolder,
    add_line_numbers,
    with_sequence_ids,
)
from ledgerloom.sources.schemas import raw_schema
from ledgerloom.sources.store import StoreVersion, Transaction
from ledgerloom.streaming.sink import StoreSink

QUARANTINE_TABLE = "stream_quarantine"
INGESTION_LOG_TABLE = "stream_ingestion_log"

_COUNT_EXPRS = {
    "rows_appended": "count_if(outcome = 'appended')",
    "rows_skipped": "count_if(outcome = 'ok') - count_if(outcome = 'appended')",
    "lines_quarantined": "count_if(outcome = 'quarantined')",
    "blank_lines": "count_if(outcome = 'blank')",
}
_TABLE_SCHEMAS = {
    QUARANTINE_TABLE: "object_key string, place bigint, line_text string, problem string",
    INGESTION_LOG_TABLE: f"object_key string, {comma_join(f'{name} bigint' for name in _COUNT_EXPRS)}",
    **{domain.raw_table: raw_schema(domain) for domain in DOMAINS},
}


def ingest_files(
    landing: LandingFolder, sink: StoreSink, stream_name: str = "landing_files"
) -> StreamingQuery:
    """Ingest files from a landing zone. A new `stream_name` replays all files without appending duplicates."""

    def load_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        _load_lines(
            transaction,
            add_line_numbers(_prepare_lines(with_sequence_ids(batch_df)), "domain"),
            landing.origin,
            "line_number",
        )

    sink.create(_TABLE_SCHEMAS)
    return sink.merge(landing.stream(), stream_name, load_batch)


def ingest_lines(
    lines: DataFrame, sink: StoreSink, origin: str, stream_name: str = "landing_lines"
) -> StreamingQuery:
    """Like `ingest_files`, for a stream with `line_id`, `object_key` and `line_text` columns."""

    def load_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        numbered_lines = with_row_number(
            _prepare_lines(batch_df).withColumnRenamed("line_id", "given_id"),
            [],
            ["given_id"],
            "line_id",
        )
        _load_lines(
            transaction, checkpoint(numbered_lines, "domain"), origin, "given_id"
        )

    sink.create(_TABLE_SCHEMAS)
    return sink.merge(lines, stream_name, load_batch)


def get_ingest_totals(snapshot: StoreVersion) -> DataFrame:
    """Return cumulative counts of appended, skipped, quarantined and blank lines per object."""
    return summarise(
        snapshot.read(INGESTION_LOG_TABLE),
        ["object_key"],
        **{name: f"sum({name})" for name in _COUNT_EXPRS},
    )


def _prepare_lines(lines: DataFrame) -> DataFrame:
    return derive(
        prepare_lines(lines, line_text="payload"),
        line_text="nvl2(problem, make_valid_utf8(line_text), NULL)",
    )


def _load_lines(
    transaction: Transaction, lines: DataFrame, origin: str, position_col: str
) -> None:
    """Append new records, quarantine invalid lines keyed by object and `position_col`, and log the counts."""
    envelope = Envelope(
        origin, datetime.now(UTC), surrogate_ids=True, records_name_batch=True
    )
    appended = append_records(
        transaction,
        wrap_in_envelope(lines.filter("verdict = 'ok' AND problem IS NULL"), envelope),
    )
    invalid_lines = lines.filter("problem IS NOT NULL").selectExpr(
        "object_key", f"{position_col} AS place", "line_text", "problem"
    )
    transaction.upsert(QUARANTINE_TABLE, invalid_lines, ["object_key", "place"])
    outcomes = [
        project(lines, "object_key", outcome="nvl2(problem, 'quarantined', verdict)"),
        project(appended, object_key="source_object_key", outcome="'appended'"),
    ]
    transaction.append(
        INGESTION_LOG_TABLE,
        summarise(union_all(outcomes), ["object_key"], **_COUNT_EXPRS),
    )

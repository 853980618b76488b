"""Add ingestion metadata to records and append those not already in the raw tables."""

from dataclasses import dataclass
from datetime import datetime
from functools import partial
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, Row
from pyspark.sql.types import StructType

from ledgerloom.domains import DOMAINS, Domain, domain_named
from ledgerloom.functions.canonical import canonical_json
from ledgerloom.functions.payload import IS_OBJECT, date, text, timestamp
from ledgerloom.functions.sql import literal, translate
from ledgerloom.ingest.triage import FIRST_VIOLATED_RULE, IS_BLANK, triage_lines
from ledgerloom.operators.frames import derive, from_rows, project, summarise, union_all
from ledgerloom.operators.schema import conform_to_schema
from ledgerloom.operators.versions import first_per_key
from ledgerloom.session import run_concurrently
from ledgerloom.sources.schemas import SOURCE_SYSTEM, raw_schema
from ledgerloom.sources.spans import Span
from ledgerloom.sources.store import Transaction

# Deduplication key: a record is stored once per source object.
RECORD_KEY = ("source_object_key", "raw_record_hash")

_APPENDED_SCHEMA = """
    table_name string, source_object_key string, raw_record_hash string, raw_id string, payload string,
    dt date, batch_id string"""


@dataclass(frozen=True)
class Envelope:
    """Settings for the ingestion metadata that a loader adds to each row."""

    # Base URI for the object keys, such as s3://bucket.
    origin: str
    loaded_at: datetime
    # Identify rows by a hash of domain, batch ID and business ID instead of the business ID itself.
    surrogate_ids: bool = False
    # Let a record's own dt and batch_id override those of its object key.
    records_name_batch: bool = False

    @property
    def bucket(self) -> str:
        uri = urlsplit(self.origin)
        return uri.netloc or uri.path


def prepare_lines(lines_df: DataFrame, **record_columns: str) -> DataFrame:
    """Classify lines and add the columns needed for loading, including any rejection reason in `problem`."""
    classified_df = triage_lines(
        lines_df,
        payload=f"IF({IS_OBJECT}, payload, NULL)",
        is_blank=IS_BLANK,
        broken_rule=FIRST_VIOLATED_RULE,
        own_dt=date("dt"),
        own_batch_id=text("batch_id"),
        own_updated_at=timestamp("updated_at"),
        **record_columns,
    )
    canonical_df = classified_df.withColumn("payload", canonical_json("payload"))
    return project(
        derive(
            canonical_df,
            verdict="IF(verdict = 'ok' AND payload IS NULL, 'bad_json', verdict)",
        ),
        "*",
        raw_record_hash="sha2(payload, 256)",
        problem="CASE verdict WHEN 'ok' THEN 'bad_' || broken_rule WHEN 'blank' THEN NULL ELSE verdict END",
    )


def wrap_in_envelope(records_df: DataFrame, envelope: Envelope) -> DataFrame:
    """Add ingestion metadata to prepared records, keeping all domains in one DataFrame."""
    prefix = translate(
        "domain", {domain.name: domain.raw_id_prefix for domain in DOMAINS}
    )
    surrogate_id = f"{prefix} || left(sha2(concat_ws('|', domain, batch_id, business_id), 256), 32)"
    return project(
        records_df,
        "line_id",
        "domain",
        "business_id",
        "payload",
        "raw_record_hash",
        raw_id=(
            surrogate_id
            if envelope.surrogate_ids
            else "coalesce(business_id, raw_record_hash)"
        ),
        source_system=literal(SOURCE_SYSTEM),
        source_bucket=literal(envelope.bucket),
        source_object_key="object_key",
        source_file_path=f"{literal(envelope.origin.rstrip('/'))} || '/' || object_key",
        dt="coalesce(own_dt, dt)" if envelope.records_name_batch else "dt",
        batch_id=(
            "coalesce(own_batch_id, batch_id)"
            if envelope.records_name_batch
            else "batch_id"
        ),
        updated_at=f"coalesce(own_updated_at, {literal(envelope.loaded_at)})",
        loaded_at=literal(envelope.loaded_at),
    )


def append_records(
    transaction: Transaction, rows: DataFrame, skip_stored: bool = True
) -> DataFrame:
    """Deduplicate envelope rows, append them to their raw tables, and return them with their `table_name`.

    `line_id` must number the lines in the load, as `add_line_numbers` does. Row IDs increase with it, including gaps.
    """
    for domain in DOMAINS:
        transaction.create_if_missing(domain.raw_table, raw_schema(domain))
    domain_extents = summarise(
        rows,
        ["domain"],
        first_key="min(source_object_key)",
        last_key="max(source_object_key)",
        first_line="min(line_id)",
        last_line="max(line_id)",
    ).collect()
    appended_dfs = run_concurrently(
        rows.sparkSession,
        partial(_append_domain, transaction, rows, skip_stored),
        domain_extents,
    )
    return union_all(
        appended_dfs or [from_rows(transaction.spark, [], _APPENDED_SCHEMA)]
    )


def reset_id_sequence(transaction: Transaction, domain: Domain) -> None:
    transaction.marks[_last_id_key(domain)] = 0


def _append_domain(
    transaction: Transaction, rows: DataFrame, skip_stored: bool, extent: Row
) -> DataFrame:
    domain = domain_named(extent.domain)
    new_df = first_per_key(
        rows.filter(f"domain = '{domain.name}'"), RECORD_KEY, ["line_id"]
    )
    if skip_stored:
        # Object keys sort by date, so this key range prunes the files for all other dates.
        existing_df = transaction.read(
            domain.raw_table,
            Span("source_object_key", extent.first_key, extent.last_key),
        )
        new_df = new_df.join(
            existing_df.selectExpr(*RECORD_KEY).distinct(),
            list(RECORD_KEY),
            "left_anti",
        )

    sequence_key = _last_id_key(domain)
    if sequence_key not in transaction.marks:
        transaction.marks[sequence_key] = (
            transaction.read(domain.raw_table)
            .selectExpr("greatest(max(id), 0)")
            .first()[0]
        )
    new_df = derive(
        new_df,
        id=f"line_id - {extent.first_line}L + {transaction.marks[sequence_key] + 1}L",
    )
    transaction.marks[sequence_key] += extent.last_line - extent.first_line + 1

    id_columns = {domain.raw_id_column: "raw_id", domain.id_field: "business_id"}
    appended_df = transaction.append(
        domain.raw_table, derive(new_df, **id_columns).hint("rebalance", "dt")
    )
    renamed_df = appended_df.withColumnRenamed(domain.raw_id_column, "raw_id")
    return conform_to_schema(
        renamed_df,
        StructType.fromDDL(_APPENDED_SCHEMA),
        {"table_name": literal(domain.raw_table)},
    )


def _last_id_key(domain: Domain) -> str:
    return f"last_id:{domain.raw_table}"

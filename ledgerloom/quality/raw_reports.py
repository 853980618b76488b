"""Operational reports on the raw tables, and the state that source systems resume from."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from ledgerloom.domains import (
    ACCOUNTS,
    CUSTOMERS,
    DOMAINS,
    MERCHANTS,
    NUMBERED_DOMAINS,
    PRODUCT_EVENTS,
    TRANSACTIONS,
    Domain,
)
from ledgerloom.functions.payload import read_payload, text, timestamp
from ledgerloom.functions.sql import matches, total
from ledgerloom.models.staging import LOAD_COLUMNS, TRANSACTION_VERSION_TIME
from ledgerloom.operators.frames import from_rows, project, summarise, union_all
from ledgerloom.operators.joins import semi_join_parent
from ledgerloom.operators.versions import first_per_key
from ledgerloom.session import checkpoint
from ledgerloom.sources.tables import Tables

RECENT_BATCHES = 25

# Maximum number of digits guaranteed to fit in a bigint.
MAX_ID_DIGITS = 18

# Each entity's id sequence starts after this number.
NUMBER_FLOORS = {CUSTOMERS: 0, ACCOUNTS: 900_000, MERCHANTS: 0}

# Number of records per entity, highest ids first, returned to a source system as its state.
LATEST_STATE_LIMITS = {
    CUSTOMERS: 5000,
    ACCOUNTS: 10_000,
    MERCHANTS: 1000,
    TRANSACTIONS: 5000,
}

CUSTOMER_NUMBERS = range(1, 100_000)
ACCOUNT_NUMBERS = range(100_000, 1_000_000)
ACCOUNTS_PER_CUSTOMER = 5

BUSINESS_TIME_FIELDS = {
    TRANSACTIONS: "transaction_timestamp",
    PRODUCT_EVENTS: "event_timestamp",
}


def row_counts(raw: Tables) -> DataFrame:
    """Count rows per table, per batch and per source object in a single scan of two columns."""
    counts = summarise(
        _union_raw_tables(raw),
        ["table_name", "batch_id", "source_object_key"],
        held="count(*)",
    )
    levels_expr = "stack(3, 'table', string(NULL), 'batch', batch_id, 'object', source_object_key) AS (level, label)"
    all_tables = [(domain.raw_table, "table") for domain in DOMAINS]
    dfs = [
        counts.selectExpr("*", levels_expr),
        from_rows(raw.spark, all_tables, "table_name string, level string"),
    ]
    return summarise(
        union_all(dfs, fill_missing=True),
        ["table_name", "level", "label"],
        row_count=total("held"),
    )


def duplicate_records(raw: Tables) -> DataFrame:
    """Find records stored more than once under the same load idempotency key."""
    keys = ["table_name", "source_object_key", "raw_record_hash"]
    return summarise(_union_raw_tables(raw), keys, duplicate_count="count(*)").filter(
        "duplicate_count > 1"
    )


def orphan_accounts(raw: Tables) -> DataFrame:
    """Find account ids referenced by raw transactions but missing from raw accounts."""
    join_key = ["account_id"]
    referenced = summarise(
        _read_payload_fields(raw, TRANSACTIONS, join_key),
        join_key,
        orphan_transaction_count="count(*)",
    )
    return referenced.join(
        _read_payload_fields(raw, ACCOUNTS, join_key).distinct(), join_key, "left_anti"
    )


def id_ranges(raw: Tables) -> DataFrame:
    """Return the range of well-formed ids in each batch. Overlapping ranges indicate a sequence reset."""
    ranges = summarise(
        union_all(
            _parse_id_numbers(raw, domain, domain is MERCHANTS)
            for domain in NUMBERED_DOMAINS
        ),
        ["entity", "batch_id"],
        rows_loaded="count(*)",
        min_number="min(id_number)",
        max_number="max(id_number)",
        min_id="min(entity_id)",
        max_id="max(entity_id)",
    )
    return _flag_recent_batches(ranges)


def time_ranges(raw: Tables) -> DataFrame:
    """Return each batch's row count and business time range for transactions and product events."""
    business_times = union_all(
        read_payload(
            raw.read(domain.raw_table),
            ["batch_id"],
            entity=f"'{domain.name}'",
            moment=timestamp(field),
        )
        for domain, field in BUSINESS_TIME_FIELDS.items()
    )
    aggregates = {
        "row_count": "count(*)",
        "first_at": "min(moment)",
        "last_at": "max(moment)",
    }
    return _flag_recent_batches(
        summarise(business_times, ["entity", "batch_id"], **aggregates)
    )


def max_id_numbers(raw: Tables) -> DataFrame:
    """Return the highest id number in use for each entity with numbered ids."""
    return union_all(
        summarise(
            _parse_id_numbers(raw, domain, domain.has_id_column),
            entity=f"'{domain.name}'",
            max_number=f"coalesce(max(id_number), {floor})",
        )
        for domain, floor in NUMBER_FLOORS.items()
    )


def number_offsets(raw: Tables) -> DataFrame:
    """Derive each batch's starting customer and account numbers deterministically from a hash of the batch id."""
    seed = "bigint(conv(left(sha2(batch_id, 256), 12), 16, 10))"

    def start_number_expr(id_range: range, id_count: str) -> str:
        return f"{id_range.start} + {seed} % greatest({len(id_range)} - greatest({id_count}, 1), 1)"

    batched = raw.read(CUSTOMERS.raw_table).filter("batch_id IS NOT NULL")
    customers = read_payload(batched, ["batch_id"], customer_id=text("customer_id"))
    return project(
        summarise(
            customers, ["batch_id"], customer_count="count(DISTINCT customer_id)"
        ),
        "*",
        customer_start=start_number_expr(CUSTOMER_NUMBERS, "customer_count"),
        account_start=start_number_expr(
            ACCOUNT_NUMBERS, f"{ACCOUNTS_PER_CUSTOMER} * customer_count"
        ),
    )


def latest_entity_state(
    raw: Tables, limits: Mapping[Domain, int] = LATEST_STATE_LIMITS
) -> DataFrame:
    """Return the latest raw record for the highest ids of each entity, excluding malformed ids and orphans."""

    def drop_orphans(df: DataFrame, parent: Domain, keys: Sequence[str]) -> DataFrame:
        return semi_join_parent(
            df, _read_payload_fields(raw, parent, keys).distinct(), keys
        )

    accounts = _get_latest_records(raw, ACCOUNTS, [ACCOUNTS, CUSTOMERS])
    transactions = _get_latest_records(
        raw, TRANSACTIONS, [ACCOUNTS, CUSTOMERS], TRANSACTION_VERSION_TIME
    )
    latest_by_domain = {
        CUSTOMERS: _get_latest_records(raw, CUSTOMERS, [CUSTOMERS]),
        MERCHANTS: _get_latest_records(raw, MERCHANTS, [MERCHANTS]),
        ACCOUNTS: drop_orphans(accounts, CUSTOMERS, ["customer_id"]),
        TRANSACTIONS: drop_orphans(
            transactions, ACCOUNTS, ["account_id", "customer_id"]
        ),
    }

    def get_top_records(domain: Domain) -> DataFrame:
        # Fetch payloads only for the selected rows to keep them out of the shuffles.
        top_ids = latest_by_domain[domain].selectExpr(
            "id", f"{domain.id_field} AS entity_id"
        )
        top_ids = top_ids.orderBy(desc("entity_id")).limit(limits[domain])
        top_records = raw.read(domain.raw_table).join(top_ids, "id")
        return top_records.selectExpr(
            f"'{domain.name}' AS entity", "entity_id", "id AS row_id", "payload"
        )

    return union_all(map(get_top_records, limits))


def _union_raw_tables(raw: Tables) -> DataFrame:
    lineage = ("batch_id", "source_object_key", "raw_record_hash")
    return union_all(
        project(raw.read(d.raw_table), *lineage, table_name=f"'{d.raw_table}'")
        for d in DOMAINS
    )


def _read_payload_fields(
    raw: Tables, domain: Domain, fields: Sequence[str]
) -> DataFrame:
    return read_payload(
        raw.read(domain.raw_table), **{field: text(field) for field in fields}
    )


def _business_id_expr(domain: Domain, prefer_column: bool) -> str:
    return (
        f"coalesce({domain.id_field}, {text(domain.id_field)})"
        if prefer_column
        else text(domain.id_field)
    )


def _parse_id_numbers(raw: Tables, domain: Domain, prefer_column: bool) -> DataFrame:
    ids = read_payload(
        raw.read(domain.raw_table),
        ["batch_id"],
        entity_id=_business_id_expr(domain, prefer_column),
    )
    valid_ids = ids.filter(matches("entity_id", domain.id_pattern(MAX_ID_DIGITS)))
    return project(
        valid_ids,
        "*",
        entity=f"'{domain.name}'",
        id_number="bigint(substring(entity_id, 2))",
    )


def _get_latest_records(
    raw: Tables,
    domain: Domain,
    domains_to_validate: Sequence[Domain],
    version_time: str = "timestamp(NULL)",
) -> DataFrame:
    id_exprs = {
        d.id_field: _business_id_expr(d, d is MERCHANTS)
        for d in (domain, *domains_to_validate)
    }
    df = read_payload(
        raw.read(domain.raw_table), LOAD_COLUMNS, **id_exprs, version_at=version_time
    )
    predicates = [
        f"{domain.id_field} IS NOT NULL",
        *(matches(d.id_field, d.id_pattern()) for d in domains_to_validate),
    ]
    order_by = [
        f"{column} DESC NULLS LAST"
        for column in ("version_at", "loaded_at", "dt", "batch_id", "id")
    ]
    return first_per_key(
        df.filter(" AND ".join(predicates)), [domain.id_field], order_by
    )


def _flag_recent_batches(batches: DataFrame) -> DataFrame:
    batches = checkpoint(batches)
    recent = first_per_key(
        batches, ["entity"], ["batch_id DESC NULLS FIRST"], RECENT_BATCHES
    )
    cutoff_per_entity = broadcast(
        summarise(recent, ["entity"], oldest_recent="min(batch_id)")
    )
    is_recent = "batch_id IS NULL OR batch_id >= oldest_recent"
    return project(
        batches.join(cutoff_per_entity, "entity"), *batches.columns, is_recent=is_recent
    )

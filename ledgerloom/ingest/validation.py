"""Pre-load data quality checks for landed batches."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from ledgerloom.domains import (
    ACCOUNTS,
    CUSTOMERS,
    DOMAINS,
    KYC_APPLICATIONS,
    MERCHANTS,
    PRODUCT_EVENTS,
    TRANSACTIONS,
    Domain,
)
from ledgerloom.functions.canonical import canonical_json
from ledgerloom.functions.payload import read_payload, text
from ledgerloom.functions.sql import comma_join, literal
from ledgerloom.ingest.line_checks import (
    KYC_CHECKS,
    TIME_CHECKS,
    VALUE_CHECKS,
    LineCheck,
    violation_counts,
)
from ledgerloom.ingest.triage import parse_valid_records, triage_lines
from ledgerloom.models.staging import LAST_LOADED, LOAD_COLUMNS
from ledgerloom.operators.frames import derive, from_rows, project, summarise, union_all
from ledgerloom.operators.joins import join_dimension, semi_join_parent
from ledgerloom.operators.versions import first_per_key
from ledgerloom.quality.mentions import count_references, orphan_count_expr
from ledgerloom.session import checkpoint
from ledgerloom.sources.landing import (
    BATCH_KEY,
    Batch,
    LandingFolder,
    batch_pattern,
    add_line_numbers,
    with_key_parts,
)
from ledgerloom.sources.store import TableStore

VALIDATION_REPORT = "landing_validation"

_PARENT_IDS = {"customer_id": text("customer_id"), "account_id": text("account_id")}


def validate_batches(
    store: TableStore,
    landing: LandingFolder,
    batch: Batch | None = None,
    expected_customers: int | None = None,
    expected_transactions: int | None = None,
) -> DataFrame:
    """Run every check on one batch, or on all, then upsert and return a report with one row per batch.

    The report has a column per check and the record count of each domain. While a batch has missing objects, only
    those are reported as errors. Each mismatch with an expected record count adds one error.
    """
    keys = list(BATCH_KEY)
    line_checks = violation_counts(TIME_CHECKS | VALUE_CHECKS | KYC_CHECKS)
    lines = add_line_numbers(
        triage_lines(
            landing.lines([batch_pattern(batch)]), **_PARENT_IDS, **line_checks
        )
    )
    records = lines.filter("verdict = 'ok'")
    count_exprs = {
        f"{domain.name}_records": f"count_if(domain = '{domain.name}')"
        for domain in DOMAINS
    }
    counts = summarise(
        records, keys, **count_exprs, **{name: f"sum({name})" for name in line_checks}
    )
    orphan_counts = _count_orphan_references(records)
    metrics = (
        _check_missing_files(lines, batch)
        .join(counts, keys, "left")
        .join(orphan_counts, keys, "left")
        .fillna(0)
    )

    mismatch_exprs = {
        f"expected_{domain.name}_mismatch": f"IF({domain.name}_records <> {literal(expected_count)}, 1L, 0L)"
        for domain, expected_count in (
            (CUSTOMERS, expected_customers),
            (TRANSACTIONS, expected_transactions),
        )
    }
    error_columns = [*line_checks, *orphan_counts.drop(*keys).columns, *mismatch_exprs]
    report = project(
        derive(metrics, **mismatch_exprs),
        *keys,
        "missing_files",
        *count_exprs,
        **{name: f"IF(missing_files = 0, {name}, NULL)" for name in error_columns},
        total_errors=f"IF(missing_files = 0, {' + '.join(error_columns)}, missing_files)",
    )
    with store.transaction() as transaction:
        return transaction.upsert(VALIDATION_REPORT, report, keys)


def count_line_violations(
    lines: DataFrame, checks: Mapping[str, LineCheck]
) -> DataFrame:
    """Count the violations of each check in each complete batch."""
    domains = dict.fromkeys(domain for check in checks.values() for domain in check)
    records = parse_valid_records(lines, domains, **violation_counts(checks))
    counts = summarise(records, BATCH_KEY, **{name: f"sum({name})" for name in checks})
    return _unpivot_check_counts(lines, counts)


def count_reference_violations(lines: DataFrame) -> DataFrame:
    """Count referential integrity violations within each complete batch."""
    return _unpivot_check_counts(
        lines, _count_orphan_references(parse_valid_records(lines, **_PARENT_IDS))
    )


def find_account_mismatches(lines: DataFrame, raw_accounts: DataFrame) -> DataFrame:
    """Find landed transactions whose account is unknown or another customer's. Landed accounts override loaded ones."""
    landed_accounts = parse_valid_records(lines, [ACCOUNTS], **_PARENT_IDS)
    accounts = union_all(
        [
            project(
                landed_accounts,
                *_PARENT_IDS,
                "batch_id",
                id="line_id",
                is_landed="true",
            ),
            read_payload(raw_accounts, LOAD_COLUMNS, **_PARENT_IDS, is_landed="false"),
        ],
        fill_missing=True,
    )
    latest_accounts = first_per_key(
        accounts, ["account_id"], ["is_landed DESC", *LAST_LOADED]
    )
    joined = join_dimension(
        parse_valid_records(lines, [TRANSACTIONS], **_PARENT_IDS),
        project(
            latest_accounts,
            "account_id",
            expected_customer_id="customer_id",
            is_known="true",
        ),
        ["account_id"],
    )
    return project(
        joined,
        "line_id",
        "business_id AS transaction_id",
        "account_id",
        "customer_id",
        "expected_customer_id",
        problem="""CASE WHEN account_id IS NULL THEN 'null_account_id'
                        WHEN customer_id IS NULL THEN 'null_customer_id'
                        WHEN is_known IS NULL THEN 'unknown_account'
                        WHEN customer_id IS DISTINCT FROM expected_customer_id THEN 'customer_mismatch' END""",
    ).filter("problem IS NOT NULL")


def find_duplicate_ids(lines: DataFrame) -> DataFrame:
    """Find ids duplicated within an object and flag those whose records conflict."""
    keys = ["object_key", "business_id"]
    records = checkpoint(
        parse_valid_records(lines, line_text="payload").select(
            *keys, "line_id", "line_text"
        )
    )
    duplicate_keys = summarise(records, keys, line_count="count(*)").filter(
        "line_count > 1"
    )
    duplicate_counts = summarise(
        semi_join_parent(records, duplicate_keys, keys).withColumn(
            "record", canonical_json("line_text")
        ),
        keys,
        line_count="count(*)",
        distinct_records="count(DISTINCT sha2(record, 256))",
        first_line_id="min(line_id)",
    )
    return derive(duplicate_counts, is_conflict="distinct_records > 1")


def _check_missing_files(
    lines: DataFrame, expected_batch: Batch | None = None
) -> DataFrame:
    """Count the missing files per batch. The merchants file is optional because merchants rarely change."""
    objects = with_key_parts(lines.selectExpr("object_key").distinct()).filter(
        "domain IS NOT NULL"
    )
    if expected_batch:
        placeholder = from_rows(
            lines.sparkSession,
            [(expected_batch.dt, expected_batch.batch_id)],
            "dt date, batch_id string",
        )
        objects = union_all([objects, placeholder], fill_missing=True)
    file_count_expr = f"count_if(domain <> '{MERCHANTS.name}')"
    return summarise(
        objects, BATCH_KEY, missing_files=f"{len(DOMAINS) - 1} - {file_count_expr}"
    )


def _count_orphan_references(records: DataFrame) -> DataFrame:
    def count_owner_mismatches(child: Domain) -> str:
        return f"sum({child.name}) - max_by({child.name}, last_account_position)"

    def count_customers_without(child: Domain) -> str:
        return f"count_if({CUSTOMERS.name} > 0 AND {child.name} = 0)"

    reference_counts = count_references(
        derive(records, merchant_id="string(NULL)", position="line_id"),
        BATCH_KEY,
        foreign_transactions=count_owner_mismatches(TRANSACTIONS),
        foreign_events=count_owner_mismatches(PRODUCT_EVENTS),
    )
    return summarise(
        reference_counts,
        BATCH_KEY,
        accounts_without_customer=orphan_count_expr(ACCOUNTS, CUSTOMERS),
        transactions_without_account=orphan_count_expr(TRANSACTIONS, ACCOUNTS),
        product_events_without_customer=orphan_count_expr(PRODUCT_EVENTS, CUSTOMERS),
        kyc_applications_without_customer=orphan_count_expr(
            KYC_APPLICATIONS, CUSTOMERS
        ),
        product_events_without_account=orphan_count_expr(PRODUCT_EVENTS, ACCOUNTS),
        transaction_customer_mismatch="sum(foreign_transactions)",
        product_event_customer_account_mismatch="sum(foreign_events)",
        customers_without_account=count_customers_without(ACCOUNTS),
        customers_without_kyc=count_customers_without(KYC_APPLICATIONS),
    )


def _unpivot_check_counts(lines: DataFrame, counts: DataFrame) -> DataFrame:
    checks = counts.drop(*BATCH_KEY).columns
    complete_batches = (
        _check_missing_files(lines)
        .filter("missing_files = 0")
        .join(counts, list(BATCH_KEY), "left")
    )
    stack_args = comma_join(f"{literal(name)}, coalesce({name}, 0)" for name in checks)
    return complete_batches.selectExpr(
        *BATCH_KEY, f"stack({len(checks)}, {stack_args}) AS (check_name, violations)"
    )

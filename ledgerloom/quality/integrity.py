"""Completeness and referential integrity checks for loaded batches."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.domains import (
    ACCOUNTS,
    CUSTOMERS,
    DOMAINS,
    KYC_APPLICATIONS,
    LEDGER_DOMAINS,
    MERCHANTS,
    PRODUCT_EVENTS,
    TRANSACTIONS,
    Domain,
)
from ledgerloom.errors import CheckFailed
from ledgerloom.functions.payload import read_payload, text
from ledgerloom.functions.sql import total
from ledgerloom.models.staging import customer_ids
from ledgerloom.operators.frames import derive, from_rows, project, summarise, union_all
from ledgerloom.operators.joins import semi_join_parent, anti_join_parent
from ledgerloom.quality.mentions import count_references, orphan_count_expr
from ledgerloom.sources.spans import Span
from ledgerloom.sources.tables import Tables


def create_batch_ids_df(spark: SparkSession, batch_ids: Iterable[str]) -> DataFrame:
    return from_rows(
        spark, [(batch_id,) for batch_id in set(batch_ids)], "batch_id string"
    )


def batch_integrity(
    raw: Tables, batches: DataFrame | None = None, customers: DataFrame | None = None
) -> DataFrame:
    """Count rows and broken references per batch. `batches` must hold distinct ids and defaults to all batches.

    Parents are looked up within the same batch, except that a KYC application may reference a customer from any batch.
    Customer ids are read from the raw table unless `customers` is provided.
    """
    spans = _batch_spans(batches)
    if customers is None:
        customers = customer_ids(raw.read(CUSTOMERS.raw_table))
    kyc_orphans = anti_join_parent(
        _records(raw, [KYC_APPLICATIONS], batches, spans), customers, ["customer_id"]
    )
    orphan_counts = summarise(kyc_orphans, ["batch_id"], stray_count="count(*)")
    joined = _count_per_batch(_records(raw, DOMAINS, batches, spans)).join(
        orphan_counts, "batch_id", "left"
    )
    return derive(
        joined, kyc_applications_without_customer="coalesce(stray_count, 0)"
    ).drop("stray_count")


def batch_verdicts(raw: Tables, batches: DataFrame | None = None) -> DataFrame:
    """Validate that each batch has customers, accounts and transactions whose references resolve within the batch."""
    broken_refs_expr = "accounts_without_customer + transactions_without_account + transaction_customer_mismatch"
    return project(
        _count_per_batch(_records(raw, LEDGER_DOMAINS, batches, _batch_spans(batches))),
        "batch_id",
        verdict=f"""CASE WHEN customer_rows = 0 THEN 'no_customers'
                         WHEN account_rows = 0 THEN 'no_accounts'
                         WHEN transaction_rows = 0 THEN 'no_transactions'
                         WHEN {broken_refs_expr} > 0 THEN 'broken_references'
                         ELSE 'passed' END""",
        broken_references=broken_refs_expr,
    )


def require_valid_batch(raw: Tables, batch_id: str) -> None:
    """Raise `CheckFailed` if the batch is not loaded or fails validation."""
    result = batch_verdicts(raw, create_batch_ids_df(raw.spark, [batch_id])).first()
    if result is None:
        raise CheckFailed(f"batch {batch_id} isn't loaded")
    if result.verdict != "passed":
        raise CheckFailed(
            f"batch {batch_id}: {result.verdict} ({result.broken_references} broken references)"
        )


def _batch_spans(batches: DataFrame | None) -> list[Span]:
    span = None if batches is None else Span.of(batches, "batch_id")
    return [span] if span else []


def _records(
    raw: Tables,
    domains: Sequence[Domain],
    batches: DataFrame | None,
    spans: Sequence[Span],
) -> DataFrame:
    raw_df = union_all(
        project(
            raw.read(domain.raw_table, *spans),
            "batch_id",
            "payload",
            position="id",
            domain=f"'{domain.name}'",
        )
        for domain in domains
    )
    batch_df = (
        raw_df.filter("batch_id IS NOT NULL")
        if batches is None
        else semi_join_parent(raw_df, batches, ["batch_id"])
    )
    parent_ids = {
        field: text(field) for field in ("customer_id", "account_id", "merchant_id")
    }
    return read_payload(batch_df, ["batch_id", "position", "domain"], **parent_ids)


def _count_per_batch(records: DataFrame) -> DataFrame:
    def owner_mismatch_count_expr(child: Domain) -> str:
        """Count account-child pairs with different owners as all pairs minus matching pairs, avoiding a join."""
        keys_not_null = "parent_id IS NOT NULL AND owner IS NOT NULL"
        matching_pairs = total(f"accounts * {child.name}", keys_not_null)
        return f"{total('accounts', keys_not_null)} * {total(child.name, keys_not_null)} - {matching_pairs}"

    def row_count_expr(domain: Domain, parent: Domain) -> str:
        return total(domain.name, f"parent = '{parent.name}'")

    reference_counts = count_references(
        records,
        ["batch_id"],
        foreign_transactions=owner_mismatch_count_expr(TRANSACTIONS),
        foreign_events=owner_mismatch_count_expr(PRODUCT_EVENTS),
    )
    return summarise(
        reference_counts,
        ["batch_id"],
        customer_rows=row_count_expr(CUSTOMERS, CUSTOMERS),
        account_rows=row_count_expr(ACCOUNTS, ACCOUNTS),
        merchant_rows=row_count_expr(MERCHANTS, MERCHANTS),
        transaction_rows=row_count_expr(TRANSACTIONS, ACCOUNTS),
        product_event_rows=row_count_expr(PRODUCT_EVENTS, CUSTOMERS),
        kyc_application_rows=row_count_expr(KYC_APPLICATIONS, CUSTOMERS),
        accounts_without_customer=orphan_count_expr(ACCOUNTS, CUSTOMERS),
        transactions_without_account=orphan_count_expr(TRANSACTIONS, ACCOUNTS),
        transaction_customer_mismatch=total("foreign_transactions"),
        transactions_without_merchant=orphan_count_expr(TRANSACTIONS, MERCHANTS),
        product_events_without_customer=orphan_count_expr(PRODUCT_EVENTS, CUSTOMERS),
        product_events_without_account=orphan_count_expr(PRODUCT_EVENTS, ACCOUNTS),
        product_event_customer_account_mismatch=total("foreign_events"),
        kyc_applications_without_customer=orphan_count_expr(
            KYC_APPLICATIONS, CUSTOMERS
        ),
        customers_without_kyc=total(
            "customers", "parent_id IS NULL OR kyc_applications = 0"
        ),
    )

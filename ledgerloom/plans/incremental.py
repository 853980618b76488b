"""Incremental transaction tables, updated by upserting only the rows loaded since their watermark.

This is cheap but has known limitations: a transaction stays missing if its account arrives after the watermark
has passed it, deletes are not propagated, and rows keep the attributes they had at write time. `audits`
measures the drift, and a full refresh removes it.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame

from ledgerloom.domains import LEDGER_DOMAINS
from ledgerloom.models.graph import Models
from ledgerloom.models.transactions import enrich_transactions, transaction_facts
from ledgerloom.plans.winners import LATEST_TABLES_BY_MODEL, IncrementalModels
from ledgerloom.sources.spans import Span, plain, filter_by_ranges
from ledgerloom.sources.store import TableStore, Transaction

INCREMENTAL_TRANSACTIONS = "incremental_transactions"
ENRICHED_TRANSACTIONS = "transactions_enriched"


def run_incremental(
    models: Models,
    store: TableStore,
    full_refresh: bool = False,
    enrich: bool = True,
    model: Callable[[DataFrame], DataFrame] = transaction_facts,
) -> None:
    """Incrementally update the transaction table and then, if `enrich` is set, the enriched table.

    `model` transforms staged transactions into the table's rows. The table schema evolves to match its output.
    """
    staging_models = [domain.staging_model for domain in LEDGER_DOMAINS]
    with store.transaction() as transaction:
        if full_refresh:
            for name in staging_models:
                LATEST_TABLES_BY_MODEL[name].drop(transaction)
            transaction.truncate(INCREMENTAL_TRANSACTIONS)
        staged = IncrementalModels(models, transaction)
        staged.get_all(staging_models)
        advance(transaction, INCREMENTAL_TRANSACTIONS, model(staged.stg_transactions))
        if enrich:
            if full_refresh:
                transaction.truncate(ENRICHED_TRANSACTIONS)
            update_enriched_transactions(transaction, staged)


def advance(transaction: Transaction, table: str, rows: DataFrame) -> DataFrame:
    """Upsert rows loaded at or after the table's watermark, update the watermark, and return the full table."""
    watermark = transaction.notes(table).get("latest_load")
    if watermark is None and transaction.parts(table):
        watermark = _load_watermark(transaction.read(table))
    new_rows = filter_by_ranges(
        rows,
        [Span("loaded_at", datetime.fromisoformat(watermark))] if watermark else [],
    )
    transaction.note(
        table,
        latest_load=_load_watermark(
            transaction.upsert(table, new_rows, ["transaction_id"])
        )
        or watermark,
    )
    return transaction.read(table)


def update_enriched_transactions(transaction: Transaction, models: Models) -> DataFrame:
    """Enrich new transactions with the current dimension attributes and upsert them into the enriched table."""
    enriched = enrich_transactions(
        transaction.read(INCREMENTAL_TRANSACTIONS),
        models.labelled_accounts,
        models.customer_basics,
        models.merchant_directory,
        models.lookup,
    )
    return advance(transaction, ENRICHED_TRANSACTIONS, enriched)


def _load_watermark(rows: DataFrame) -> str | None:
    loaded_at_range = Span.of(rows, "loaded_at")
    return plain(loaded_at_range.high) if loaded_at_range else None

"""Slowly changing dimension (SCD type 2) history, updated on each snapshot run."""

from pyspark.sql import DataFrame

from ledgerloom.domains import LEDGER_DOMAINS
from ledgerloom.models.graph import Models
from ledgerloom.operators.frames import project
from ledgerloom.operators.history import as_open_versions
from ledgerloom.operators.joins import (
    join_dimension,
    without_broadcast,
    without_broadcast_if_large,
)
from ledgerloom.plans.winners import IncrementalModels
from ledgerloom.session import RollingCheckpoint
from ledgerloom.sources.store import TableStore, Transaction

CUSTOMER_HISTORY = "snapshot_customers"
TRANSACTION_HISTORY = "snapshot_transactions"


def run_customer_snapshot(models: Models, store: TableStore) -> None:
    with store.transaction() as transaction:
        incremental_models = IncrementalModels(models, transaction)
        merge_scd2_history(
            transaction,
            CUSTOMER_HISTORY,
            incremental_models.stg_customers,
            "customer_id",
        )


def run_transaction_snapshot(models: Models, store: TableStore) -> None:
    with store.transaction() as transaction:
        incremental_models = IncrementalModels(models, transaction)
        incremental_models.get_all([domain.staging_model for domain in LEDGER_DOMAINS])
        merge_scd2_history(
            transaction,
            TRANSACTION_HISTORY,
            incremental_models.stg_transactions,
            "transaction_id",
        )


def merge_scd2_history(
    transaction: Transaction, table: str, source_df: DataFrame, key: str
) -> DataFrame:
    """Merge the source rows, one per key, into an SCD type 2 table, and return the full history.

    A row opens a new version if its key is new or its `updated_at` is later than the open version's `valid_from`.
    The previous version is then closed at that `updated_at`. Other rows are ignored, and keys missing from
    `source_df` stay open. Only newly opened or closed versions are written.
    """
    incoming_df = as_open_versions(source_df, "updated_at")
    if not transaction.parts(table):
        return transaction.replace(table, incoming_df)

    open_df = transaction.read(table).filter("valid_to IS NULL")
    joined_df = incoming_df.join(
        without_broadcast(project(open_df, key, _open_since="valid_from")), key, "left"
    )
    checkpoint = RollingCheckpoint()
    new_df = checkpoint.advance(
        joined_df.filter("_open_since IS NULL OR valid_from > _open_since").drop(
            "_open_since"
        )
    )
    end_times_df = without_broadcast_if_large(
        project(new_df, key, valid_to="valid_from"), checkpoint.size()
    )
    closed_df = join_dimension(open_df.drop("valid_to"), end_times_df, [key], "inner")
    transaction.upsert(
        table,
        new_df.unionByName(closed_df, allowMissingColumns=True),
        [key, "valid_from"],
    )
    return transaction.read(table)

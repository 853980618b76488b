"""Materialise models in a warehouse and read them back."""

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from ledgerloom.errors import CheckFailed
from ledgerloom.models.graph import MODELS, Layer, Model, Models, model_named
from ledgerloom.models.transactions import FACT_COLUMNS, transaction_facts
from ledgerloom.operators.frames import from_rows
from ledgerloom.plans import incremental, snapshots
from ledgerloom.plans.winners import LATEST_TABLES_BY_MODEL
from ledgerloom.quality.data_tests import key_tests, run_tests, store_results
from ledgerloom.session import run_concurrently
from ledgerloom.sources.lookups import LOOKUP_COLUMNS, read_code_list, lookup_table_name
from ledgerloom.sources.store import StoreVersion, TableStore, Transaction
from ledgerloom.sources.tables import Tables

# Staging is materialised because a view would reparse all raw JSON for every model and dashboard that reads it.
LAYER_KINDS = {
    Layer.STAGING: "table",
    Layer.INTERMEDIATE: "table",
    Layer.HISTORY: "table",
    Layer.MART: "view",
    Layer.EXTRACT: "view",
}


class WarehouseModels(Models):
    """Models backed by a warehouse. Materialised models are read from storage, and the rest are derived from them."""

    def __init__(
        self,
        sources: Tables,
        store_version: StoreVersion,
        as_of: datetime | None = None,
        loaded_until: datetime | None = None,
    ):
        super().__init__(sources, as_of, loaded_until)
        self.stored = store_version

    def has_table(self, name: str) -> bool:
        latest_table = LATEST_TABLES_BY_MODEL.get(name)
        return self.stored.exists(name) or (
            latest_table is not None and self.stored.exists(latest_table.table)
        )

    def resolve(self, model: Model) -> DataFrame:
        if self.stored.exists(model.name):
            return self.stored.read(model.name)
        if self.has_table(model.name):
            return LATEST_TABLES_BY_MODEL[model.name].staged(self.stored, self)
        # The finance marts must stay consistent with the enriched table, even when it is maintained incrementally.
        if model is Models.transaction_facts and self.has_table(
            "transactions_enriched"
        ):
            return self.transactions_enriched.selectExpr(*FACT_COLUMNS)
        return model.plan(self)

    def lookup_source(self, code_set: str) -> Tables:
        return (
            self.stored
            if self.stored.exists(lookup_table_name(code_set))
            else self.sources
        )

    def register_views(self, names: Sequence[str] = tuple(MODELS)) -> None:
        """Register the models as temporary views in the Spark session."""
        for name, df in self.get_all(names).items():
            df.createOrReplaceTempView(name)

    def kind(self, name: str) -> str | None:
        if self.stored.exists(name):
            return "table"
        return "view" if self.spark.catalog.tableExists(name) else None


class Build(WarehouseModels):
    """Materialises each selected table on first access, so tables are always built in dependency order.

    Unselected tables are read as stored. Without `full_refresh`, the enriched transactions are updated
    incrementally, and most staging models become views over their latest-version tables.
    History tables are always merged into, never rebuilt.
    """

    def __init__(
        self,
        sources: Tables,
        transaction: Transaction,
        selected: Collection[str],
        as_of: datetime | None = None,
        loaded_until: datetime | None = None,
        full_refresh: bool = True,
    ):
        super().__init__(sources, transaction, as_of, loaded_until)
        self._transaction = transaction
        self._to_store = {
            name for name in selected if LAYER_KINDS[model_named(name).layer] == "table"
        }
        self._full_refresh = full_refresh

    def has_table(self, name: str) -> bool:
        return name in self._to_store or super().has_table(name)

    def resolve(self, model: Model) -> DataFrame:
        transaction = self._transaction
        if model.name not in self._to_store:
            return super().resolve(model)
        match model:
            case Models.snapshot_customers:
                return snapshots.merge_scd2_history(
                    transaction, model.name, self.stg_customers, "customer_id"
                )
            case Models.snapshot_transactions:
                return snapshots.merge_scd2_history(
                    transaction, model.name, self.stg_transactions, "transaction_id"
                )
            case _ if model.name in LATEST_TABLES_BY_MODEL and not self._full_refresh:
                transaction.drop(model.name)
                return LATEST_TABLES_BY_MODEL[model.name].catch_up(transaction, self)
            case Models.transactions_enriched if not self._full_refresh:
                facts_df = transaction_facts(self.stg_transactions)
                incremental.advance(
                    transaction, incremental.INCREMENTAL_TRANSACTIONS, facts_df
                )
                return incremental.update_enriched_transactions(transaction, self)
            # A full refresh resets the incremental state, so the next incremental run starts from scratch.
            case _ if model.name in LATEST_TABLES_BY_MODEL:
                LATEST_TABLES_BY_MODEL[model.name].drop(transaction)
            case Models.transactions_enriched:
                transaction.truncate(incremental.INCREMENTAL_TRANSACTIONS)
        return transaction.replace(model.name, model.plan(self))

    def load_lookups(self) -> None:
        """Copy the lookup tables into the warehouse, so its views use the same labels its tables were built with."""

        def load_lookup(code_set: str) -> None:
            self._transaction.replace(
                lookup_table_name(code_set), read_code_list(self.sources, code_set)
            )

        run_concurrently(self.spark, load_lookup, LOOKUP_COLUMNS)

    def build_and_test(self, names: Sequence[str]) -> DataFrame:
        """Run each model's key tests as soon as it is built, then store and return the results."""
        tests = [test for name in names for test in key_tests(name, MODELS[name].key)]
        return store_results(
            self._transaction, run_tests(self.spark, self.get, tests), self.as_of
        )


def build_warehouse(
    sources: Tables,
    store: TableStore,
    names: Sequence[str] = tuple(MODELS),
    as_of: datetime | None = None,
) -> DataFrame:
    """Rebuild the named models (default: all) in a single commit, and return their layer, kind and row count.

    Key test failures are stored with the other results and don't fail the build. The sources are not modified.
    """
    with store.transaction() as transaction:
        build = Build(sources, transaction, names, as_of)
        build.load_lookups()
        results_df = build.build_and_test(names)
        build.register_views(names)
        inventory = [(name, MODELS[name].layer, build.kind(name)) for name in names]
        mismatched_models = [
            name for name, layer, kind in inventory if kind != LAYER_KINDS[layer]
        ]
        if mismatched_models:
            raise CheckFailed(
                f"not of the kind that their layer calls for: {', '.join(mismatched_models)}"
            )
    row_counts_df = results_df.filter("test_name = 'unique'").selectExpr(
        "model", "rows_tested AS row_count"
    )
    return from_rows(
        store.spark, inventory, "model string, layer string, kind string"
    ).join(row_counts_df, "model")


def refresh_tables(
    sources: Tables, store: TableStore, names: Sequence[str], full_refresh: bool = True
) -> WarehouseModels:
    """Rebuild only the named models, without loading lookups or running tests, and return the updated warehouse."""
    with store.transaction() as transaction:
        build = Build(sources, transaction, names, full_refresh=full_refresh)
        build.get_all(names)
    return build

"""Multi-stage jobs: the evening cycle, the landing-to-finance pipeline, and a full reset and reload."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from ledgerloom.domains import DOMAINS, LEDGER_DOMAINS
from ledgerloom.errors import CheckFailed
from ledgerloom.functions.sql import literal
from ledgerloom.ingest.envelopes import reset_id_sequence
from ledgerloom.ingest.loaders import ingest_folder, load_folder
from ledgerloom.models.graph import Layer, Model, models_in
from ledgerloom.operators.frames import derive, from_rows, project, summarise, union_all
from ledgerloom.plans.warehouse import Build, refresh_tables
from ledgerloom.quality.freshness import source_freshness
from ledgerloom.quality.raw_reports import duplicate_records
from ledgerloom.session import checkpoint, scratch_scope
from ledgerloom.sources.landing import LandingFolder
from ledgerloom.sources.store import TableStore
from ledgerloom.sources.tables import Tables

FRESHNESS_HISTORY = "source_freshness"

FINANCE_TABLES = (
    "stg_customers",
    "stg_accounts",
    "stg_merchants",
    "stg_transactions",
    "transactions_enriched",
    "daily_finance_kpis",
)
EVENING_TABLES = (
    *FINANCE_TABLES,
    "stg_kyc_applications",
    "customer_kyc_status",
    "customer_profile",
    "account_enriched",
    "snapshot_customers",
    "snapshot_transactions",
)
FINANCE_MARTS = (
    "daily_finance_kpis",
    "daily_finance_metrics",
    "daily_transaction_metrics",
    "merchant_performance",
    "transactions_current",
)


@dataclass(frozen=True)
class FinanceRun:
    figures: DataFrame
    refused: DataFrame


class _EveningBuild(Build):
    """A build that checkpoints staged customers, accounts and transactions for downstream tables and tests.

    These models are views over the latest record versions, so each consumer would otherwise repeat the joins to
    the upserted keys and parent tables.
    """

    def resolve(self, model: Model) -> DataFrame:
        df = super().resolve(model)
        return (
            checkpoint(df)
            if model.name in (domain.staging_model for domain in LEDGER_DOMAINS)
            else df
        )


def run_evening_cycle(
    sources: Tables,
    store: TableStore,
    loaded_until: datetime | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Update the warehouse to a point in time and return the results of its key tests.

    Records source freshness, rebuilds the dimensions, updates the transaction and history tables and publishes the
    finance marts, all in one commit. Stale sources and test failures are recorded and do not abort the cycle.
    """
    with scratch_scope(), store.transaction() as transaction:
        build = _EveningBuild(
            sources, transaction, EVENING_TABLES, now, loaded_until, full_refresh=False
        )
        freshness = derive(
            source_freshness(sources, build.as_of, loaded_until),
            checked_at=literal(build.as_of),
        )
        transaction.upsert(FRESHNESS_HISTORY, freshness, ["checked_at"])
        test_results = build.build_and_test(EVENING_TABLES)
    build.register_views(FINANCE_MARTS)
    return test_results


def landing_to_finance(
    landing: LandingFolder,
    raw: TableStore,
    warehouse: TableStore,
    loaded_at: datetime | None = None,
) -> FinanceRun:
    """Ingest all landing files, then fully refresh the finance tables. Both steps are idempotent."""
    load_result = ingest_folder(raw, landing, loaded_at=loaded_at)
    return FinanceRun(
        refresh_tables(raw.current(), warehouse, FINANCE_TABLES).daily_finance_kpis,
        load_result.refused,
    )


def reset_and_reload(
    landing: LandingFolder,
    raw: TableStore,
    warehouse: TableStore,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Reload the raw tables from the landing folder, rebuild staging, and return row counts per domain.

    The truncate and reload are committed atomically, so readers never see empty raw tables.
    """
    previous_version = raw.current()
    with raw.transaction() as transaction:
        for domain in DOMAINS:
            transaction.truncate(domain.raw_table)
            reset_id_sequence(transaction, domain)
        load_folder(transaction, landing, None, loaded_at)
        if not duplicate_records(transaction).isEmpty():
            raise CheckFailed("the reload stored a record twice")
    staged = refresh_tables(transaction, warehouse, models_in(Layer.STAGING))

    stage_dfs = [
        from_rows(
            raw.spark,
            [(domain.name, None) for domain in DOMAINS],
            "domain string, stage string",
        )
    ]
    for domain in DOMAINS:
        stages = {
            "raw": transaction.read(domain.raw_table),
            "staged": staged.get(domain.staging_model),
        }
        if previous_version.exists(domain.raw_table):
            stages["removed"] = previous_version.read(domain.raw_table)
        stage_dfs += [
            project(table, domain=f"'{domain.name}'", stage=f"'{stage}'")
            for stage, table in stages.items()
        ]
    return summarise(
        union_all(stage_dfs),
        ["domain"],
        rows_removed="count_if(stage = 'removed')",
        raw_rows="count_if(stage = 'raw')",
        staged_rows="count_if(stage = 'staged')",
    )

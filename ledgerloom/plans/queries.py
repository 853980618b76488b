"""Query wrappers for the jobs that maintain tables. Each runs in a temporary store and does not modify its input.

Scheduled jobs are replayed once per cutoff in `runs`. Each run reads only the raw rows loaded up to its cutoff.
"""

from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.defaults import (
    INCREMENTAL_RUNS,
    INITIAL_BATCH,
    PUBLICATION_RUNS,
    REPORTING_TIME,
    SNAPSHOT_RUNS,
    WITHDRAWN_BATCH,
    WITHDRAWN_DAY,
)
from ledgerloom.domains import LEDGER_DOMAINS
from ledgerloom.functions.sql import literal
from ledgerloom.models import risk
from ledgerloom.models.customers import dim_customer_history
from ledgerloom.models.graph import Layer, Models, models_in, open_models
from ledgerloom.models.transactions import transaction_status_history
from ledgerloom.operators.frames import summarise, union_all
from ledgerloom.plans import audits, cycles, maintenance, marts, snapshots, warehouse
from ledgerloom.plans.incremental import (
    ENRICHED_TRANSACTIONS,
    INCREMENTAL_TRANSACTIONS,
    run_incremental,
)
from ledgerloom.session import checkpoint, run_concurrently, create_scratch_folder
from ledgerloom.sources.files import escape_glob
from ledgerloom.sources.schemas import RAW_TABLES
from ledgerloom.sources.store import TableStore
from ledgerloom.sources.tables import ParquetFolder

Runs = Sequence[datetime | None]
Job = Callable[[Models, TableStore], None]


def _replay(spark: SparkSession, data_dir: str, job: Job, runs: Runs) -> TableStore:
    sources = ParquetFolder(spark, data_dir)
    store = TableStore.temporary(spark)
    for loaded_until in runs:
        job(Models(sources, loaded_until=loaded_until), store)
    return store


def build_warehouse(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Run a full refresh of the staging, intermediate, history and mart layers, and list the models built."""
    names = models_in(Layer.STAGING, Layer.INTERMEDIATE, Layer.HISTORY, Layer.MART)
    return warehouse.build_warehouse(
        ParquetFolder(spark, data_dir), TableStore.temporary(spark), names, as_of
    )


def daily_refresh(
    spark: SparkSession, data_dir: str, runs: Runs = INCREMENTAL_RUNS
) -> DataFrame:
    """Return the daily finance KPIs after replaying the evening cycles. Results can differ from a full refresh."""
    sources = ParquetFolder(spark, data_dir)
    store = TableStore.temporary(spark)
    for loaded_until in runs:
        cycles.run_evening_cycle(
            sources, store, loaded_until, now=loaded_until or REPORTING_TIME
        )
    return store.read("daily_finance_kpis")


def incremental_transactions(
    spark: SparkSession, data_dir: str, runs: Runs = INCREMENTAL_RUNS
) -> DataFrame:
    """Return the transaction table built by upserting only the rows loaded since the previous run."""
    return _replay(spark, data_dir, partial(run_incremental, enrich=False), runs).read(
        INCREMENTAL_TRANSACTIONS
    )


def incremental_transactions_enriched(
    spark: SparkSession, data_dir: str, runs: Runs = INCREMENTAL_RUNS
) -> DataFrame:
    """Return each transaction with its account, customer and merchant attributes as of the run that wrote it."""
    return (
        _replay(spark, data_dir, run_incremental, runs)
        .read(ENRICHED_TRANSACTIONS)
        .selectExpr(
            "transaction_id",
            "account_id",
            "customer_id",
            "transaction_date",
            "amount",
            "currency",
            "transaction_status",
            "transaction_flow",
            "is_successful_status",
            "merchant_id",
            "merchant_name",
            "merchant_risk_tier",
            "account_type",
            "plan_tier",
            "account_status",
            "customer_status",
            "country",
            "loaded_at",
        )
    )


def incremental_drift_audit(
    spark: SparkSession, data_dir: str, runs: Runs = INCREMENTAL_RUNS
) -> DataFrame:
    """Return transactions that are missing, extra or stale in the incremental table compared with a full refresh."""
    incremental_df = _replay(spark, data_dir, run_incremental, runs).read(
        ENRICHED_TRANSACTIONS
    )
    return audits.drift(
        incremental_df, open_models(spark, data_dir).transactions_enriched
    )


def lineage_continuity(
    spark: SparkSession, data_dir: str, runs: Runs = INCREMENTAL_RUNS
) -> DataFrame:
    """Count transactions at each step from staging to the daily aggregates, along with orphaned enriched rows."""
    store = _replay(spark, data_dir, run_incremental, runs)
    return audits.lineage_counts(open_models(spark, data_dir), store.current())


def snapshot_customers(
    spark: SparkSession, data_dir: str, runs: Runs = SNAPSHOT_RUNS
) -> DataFrame:
    """Return the customer history dimension recorded by the scheduled snapshots."""
    store = _replay(spark, data_dir, snapshots.run_customer_snapshot, runs)
    return dim_customer_history(store.read(snapshots.CUSTOMER_HISTORY))


def snapshot_transactions(
    spark: SparkSession, data_dir: str, runs: Runs = SNAPSHOT_RUNS
) -> DataFrame:
    """Return the transaction status history recorded by the scheduled snapshots."""
    store = _replay(spark, data_dir, snapshots.run_transaction_snapshot, runs)
    return transaction_status_history(store.read(snapshots.TRANSACTION_HISTORY))


def customer_risk_summary(
    spark: SparkSession, data_dir: str, runs: Runs = SNAPSHOT_RUNS[:-1]
) -> DataFrame:
    """Summarise versions, reviews and rejections for current customers, using the history before today's snapshot."""
    history_df = _replay(spark, data_dir, snapshots.run_customer_snapshot, runs).read(
        snapshots.CUSTOMER_HISTORY
    )
    return risk.customer_risk_summary(
        open_models(spark, data_dir).stg_customers, history_df
    )


def raw_retention_cleanup(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Apply the retention periods to a copy of the raw tables, and return the deleted and retained row counts."""
    store = TableStore.copy_of(ParquetFolder(spark, data_dir), RAW_TABLES)
    return maintenance.apply_retention(store, now)


def keep_single_batch(
    spark: SparkSession, data_dir: str, batch_id: str = INITIAL_BATCH
) -> DataFrame:
    """Delete all but one batch from a copy of the raw customer, account and transaction tables."""
    store = TableStore.copy_of(
        ParquetFolder(spark, data_dir), [domain.raw_table for domain in LEDGER_DOMAINS]
    )
    return maintenance.keep_single_batch(store, batch_id)


def withdraw_raw_batches(
    spark: SparkSession,
    data_dir: str,
    batch_id: str = WITHDRAWN_BATCH,
    day: date = WITHDRAWN_DAY,
) -> DataFrame:
    """Delete a batch and a day from a copy of the raw tables, and return the staged entities that change."""
    sources = ParquetFolder(spark, data_dir)
    store = TableStore.temporary(spark)
    maintenance.adopt_tables(sources, store, RAW_TABLES)
    maintenance.withdraw(store, batch_id=batch_id)
    maintenance.withdraw(store, day=day)
    return audits.staging_changes(Models(sources), Models(store.current()))


def repair_raw_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a copy of the raw tables, and return the deleted rows."""
    return maintenance.remove_duplicates(
        TableStore.copy_of(ParquetFolder(spark, data_dir), RAW_TABLES)
    )


def publish_marts(
    spark: SparkSession, data_dir: str, runs: Runs = PUBLICATION_RUNS
) -> DataFrame:
    """Build and publish the marts once per run, and summarise the output an external consumer sees after each."""
    sources = ParquetFolder(spark, data_dir)
    store = TableStore.temporary(spark)
    tables = models_in(Layer.STAGING, Layer.INTERMEDIATE, Layer.HISTORY)
    location = create_scratch_folder(spark, "marts")
    reports = []
    for run_number, loaded_until in enumerate(runs, start=1):
        with store.transaction() as transaction:
            build = warehouse.Build(
                sources, transaction, tables, REPORTING_TIME, loaded_until
            )
            build.get_all(tables)
        outputs = marts.publish_marts(build, location).items()
        reports.append(
            checkpoint(
                union_all(
                    run_concurrently(
                        spark, partial(_read_back, spark, run_number), outputs
                    )
                )
            )
        )
    return union_all(reports)


def _read_back(
    spark: SparkSession, publication: int, mart: tuple[str, str]
) -> DataFrame:
    name, uri = mart
    df = spark.read.parquet(escape_glob(uri))
    return summarise(
        df,
        publication=literal(publication),
        mart=literal(name),
        row_count="count(*)",
        amount_total=f"CAST({'sum(amount)' if 'amount' in df.columns else 'NULL'} AS decimal(28, 2))",
        address=literal(uri),
    )

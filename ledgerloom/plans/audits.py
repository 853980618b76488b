"""Audits that compare tables with a full refresh or an earlier version. Differences are reported, not repaired."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerloom.domains import DOMAINS
from ledgerloom.functions.sql import comma_join, literal, total
from ledgerloom.models.finance import daily_finance_kpis
from ledgerloom.models.graph import Models
from ledgerloom.operators.frames import project, summarise, union_all
from ledgerloom.plans.incremental import ENRICHED_TRANSACTIONS, INCREMENTAL_TRANSACTIONS
from ledgerloom.sources.store import StoreVersion

_TRANSACTION_STATE_COLUMNS = ("transaction_status", "amount", "loaded_at")
_ATTRIBUTE_COLUMNS = (
    "merchant_name",
    "merchant_risk_tier",
    "account_type",
    "plan_tier",
    "account_status",
    "customer_status",
    "country",
)


def drift(incremental: DataFrame, refreshed: DataFrame) -> DataFrame:
    """Return transactions that differ between two versions of the enriched table, with the type of drift."""

    def pack_compared_columns(df: DataFrame, alias: str) -> DataFrame:
        return project(
            df,
            "transaction_id",
            **{
                alias: f"struct({comma_join([*_TRANSACTION_STATE_COLUMNS, *_ATTRIBUTE_COLUMNS])})"
            },
        )

    def build_diff_condition(columns: Sequence[str]) -> str:
        return " OR ".join(
            f"kept.{column} IS DISTINCT FROM fresh.{column}" for column in columns
        )

    return project(
        pack_compared_columns(incremental, "kept").join(
            pack_compared_columns(refreshed, "fresh"), "transaction_id", "full"
        ),
        "transaction_id",
        drift=f"""CASE WHEN kept IS NULL THEN 'missing'
                       WHEN fresh IS NULL THEN 'extra'
                       WHEN {build_diff_condition(_TRANSACTION_STATE_COLUMNS)} THEN 'stale_transaction'
                       WHEN {build_diff_condition(_ATTRIBUTE_COLUMNS)} THEN 'stale_attributes' END""",
        incremental_status="kept.transaction_status",
        refreshed_status="fresh.transaction_status",
    ).filter("drift IS NOT NULL")


def staging_changes(before: Models, after: Models) -> DataFrame:
    """Return staged entities removed, added or reverted to another version by deleting whole batches or days."""

    def get_staged_versions(models: Models, alias: str) -> DataFrame:
        staged = models.get_all([domain.staging_model for domain in DOMAINS])
        return union_all(
            project(
                df,
                model=literal(name),
                entity_id=domain.id_field,
                **{alias: "struct(dt, batch_id)"},
            )
            for domain, (name, df) in zip(DOMAINS, staged.items(), strict=True)
        )

    joined = get_staged_versions(before, "old").join(
        get_staged_versions(after, "new"), ["model", "entity_id"], "full"
    )
    return project(
        joined.filter("old IS DISTINCT FROM new"),
        "model",
        "entity_id",
        change="CASE WHEN new IS NULL THEN 'removed' WHEN old IS NULL THEN 'added' ELSE 'reverted' END",
        batch_id_before="old.batch_id",
        batch_id_after="new.batch_id",
    )


def lineage_counts(models: Models, store_version: StoreVersion) -> DataFrame:
    """Count transactions at each stage from staging to the daily KPIs, plus orphaned rows in the enriched table."""
    enriched = store_version.read(ENRICHED_TRANSACTIONS)

    def count_orphans_by_key(parents: DataFrame, key: str) -> DataFrame:
        return summarise(enriched, [key], transaction_count="count(*)").join(
            parents, key, "left_anti"
        )

    count_expr = "count(*)"
    sum_expr = total("transaction_count")
    metrics = {
        "stg_transactions": (models.stg_transactions, count_expr),
        "incremental_transactions": (
            store_version.read(INCREMENTAL_TRANSACTIONS),
            count_expr,
        ),
        "incremental_transactions_enriched": (enriched, count_expr),
        "daily_refresh": (daily_finance_kpis(enriched), sum_expr),
        "orphans_to_accounts": (
            count_orphans_by_key(models.stg_accounts, "account_id"),
            sum_expr,
        ),
        "orphans_to_customers": (
            count_orphans_by_key(models.known_customers(), "customer_id"),
            sum_expr,
        ),
    }
    return union_all(
        summarise(df, metric=literal(name), row_count=agg_expr)
        for name, (df, agg_expr) in metrics.items()
    )

"""Incremental staging.

Each new raw row must be ranked against all earlier versions of its record. Persisting the latest parsed versions means
scheduled runs don't reparse the JSON of the whole raw table, even after retention has deleted rows from it. Parent
references are still rechecked on every run, so the staged rows match those of a full refresh.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from ledgerloom.domains import (
    ACCOUNTS,
    CUSTOMERS,
    KYC_APPLICATIONS,
    PRODUCT_EVENTS,
    TRANSACTIONS,
    Domain,
)
from ledgerloom.functions.sql import literal
from ledgerloom.models import staging
from ledgerloom.models.graph import Model, Models
from ledgerloom.operators.frames import project, summarise, union_all
from ledgerloom.operators.joins import (
    join_dimension,
    without_broadcast,
    without_broadcast_if_large,
    semi_join_parent,
)
from ledgerloom.operators.versions import first_per_key
from ledgerloom.session import checkpoint, run_concurrently
from ledgerloom.sources.spans import Span, plain
from ledgerloom.sources.store import StoreVersion, Transaction

# The `staging.LAST_LOADED` ordering as struct fields. Structs compare field by field, with nulls lowest.
_LOAD_RANK = "loaded_at, dt IS NULL, dt, batch_id IS NULL, batch_id, id"


@dataclass(frozen=True)
class LatestVersionTable:
    """A table holding the latest version of each record in a domain."""

    table: str
    domain: Domain
    # Parses raw rows into typed versions.
    parse: Callable[[DataFrame], DataFrame]
    # Transforms the latest versions into staged rows.
    stage: Callable[[DataFrame, Models], DataFrame]
    # Whether versions are ranked by `version_at` first, with load order as the tiebreaker.
    is_dated: bool = False

    @property
    def runners_up(self) -> str:
        """Name of the table of late-arriving older versions, kept as fallbacks for when the latest version expires."""
        return f"{self.table}_runners_up"

    def pick(self, raw_df: DataFrame) -> DataFrame:
        """Parse raw rows and return the latest version of each record."""
        return self._best(self.parse(raw_df))

    def catch_up(self, transaction: Transaction, models: Models) -> DataFrame:
        """Merge the raw rows not yet processed by an earlier run, and return the staged rows."""
        raw_table, state = self.domain.raw_table, transaction.notes(self.table)
        raw_state = {
            "epoch": models.sources.epoch(raw_table),
            "expired_before": models.sources.expired_before(raw_table),
        }
        is_cutoff_before_watermark = models.loaded_until and (
            state.get("loaded_at") or ""
        ) > plain(models.loaded_until)
        if (
            state.get("epoch") != raw_state["epoch"]
            or state["loaded_at"] is None
            or is_cutoff_before_watermark
        ):
            self.drop(transaction)
            new_df, state = models.raw(raw_table), raw_state
        else:
            # The id watermark catches rows that a slow load committed after the last run with an earlier `loaded_at`.
            new_spans = Span(
                "loaded_at", datetime.fromisoformat(state["loaded_at"])
            ), Span("id", state["id"] + 1)
            new_df = models.raw(raw_table, *new_spans)

        versions_df = self.parse(new_df)
        if state["expired_before"] != raw_state["expired_before"]:
            versions_df = union_all([versions_df, *self._expire(transaction, models)])
        if self.is_dated:
            self._merge_keeping_runners_up(transaction, versions_df)
        else:
            self.merge(transaction, self._best(versions_df))

        maxima = (
            summarise(new_df, loaded_at="max(loaded_at)", id="max(id)")
            .toArrow()
            .to_pylist()[0]
        )
        watermarks = {
            col: max({plain(value), state.get(col)} - {None}, default=None)
            for col, value in maxima.items()
        }
        transaction.note(self.table, **raw_state, **watermarks)
        return self.staged(transaction, models)

    def merge(self, transaction: Transaction, incoming_df: DataFrame) -> DataFrame:
        """Upsert and return the incoming versions (one per record) that are new or outrank the stored version."""
        updates_df = (
            self._against_stored(transaction, incoming_df)
            .filter(f"{self._standing} > 0")
            .drop("_to_beat")
        )
        return transaction.upsert(self.table, updates_df, [self.domain.id_field])

    def staged(self, store_version: StoreVersion, models: Models) -> DataFrame:
        return self.stage(store_version.read(self.table), models)

    def drop(self, transaction: Transaction) -> None:
        transaction.drop(self.table)
        transaction.drop(self.runners_up)

    def _best(self, versions_df: DataFrame) -> DataFrame:
        order = staging.LAST_CHANGED if self.is_dated else staging.LAST_LOADED
        return first_per_key(versions_df, [self.domain.id_field], order)

    @property
    def _rank(self) -> str:
        return f"struct({'version_at, ' * self.is_dated}{_LOAD_RANK})"

    @property
    def _standing(self) -> str:
        """SQL comparing a version to the stored one: 1 if newer or none is stored, 0 if the same row, -1 if older."""
        return f"CASE WHEN {self._rank} < _to_beat THEN -1 WHEN {self._rank} = _to_beat THEN 0 ELSE 1 END"

    def _against_stored(
        self, transaction: Transaction, df: DataFrame, keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Add the stored version's rank as `_to_beat` to `df`, which holds the latest incoming version per record.

        Pass `keys_df` if the incoming keys (duplicates allowed) can be read without recomputing `df`.
        """
        if not transaction.parts(self.table):
            # Produce a null with the same type as the rank.
            return project(df, "*", _to_beat=f"IF(false, {self._rank}, NULL)")
        key = [self.domain.id_field]
        stored_ranks_df = project(
            transaction.read(self.table), *key, _to_beat=self._rank
        )
        if transaction.size_of(self.table) > transaction.small_bytes:
            # Once Spark knows the incoming batch is small, it filters the table by those keys instead of shuffling it.
            if keys_df is None:
                df = checkpoint(df)
                keys_df = df.select(key)
            stored_ranks_df = semi_join_parent(stored_ranks_df, keys_df.distinct(), key)
        else:
            stored_ranks_df = without_broadcast_if_large(
                stored_ranks_df, transaction.size_of(self.table)
            )
        # Neither side has key skew, so the incoming rows can keep their partitioning from the ranking step.
        return df.join(stored_ranks_df, key, "left").select(*df.columns, "_to_beat")

    def _merge_keeping_runners_up(
        self, transaction: Transaction, versions_df: DataFrame
    ) -> None:
        key = [self.domain.id_field]
        is_newer = f"{self._standing} > 0"
        versions_df = checkpoint(versions_df)
        candidates_df = checkpoint(
            self._against_stored(
                transaction, self._best(versions_df), versions_df.select(key)
            )
        )
        updates_df = candidates_df.filter(is_newer).drop("_to_beat")
        comparison_df = project(
            candidates_df, *key, "_to_beat", _won_at=f"IF({is_newer}, loaded_at, NULL)"
        )
        joined_df = join_dimension(
            versions_df, without_broadcast(comparison_df), key
        ).filter(f"{self._standing} <> 0")
        fallback_df = joined_df.filter("_won_at IS NULL OR loaded_at > _won_at").select(
            versions_df.columns
        )
        upserts = [
            (self.table, updates_df, key),
            (self.runners_up, fallback_df, ["id"]),
        ]
        run_concurrently(
            transaction.spark, lambda args: transaction.upsert(*args), upserts
        )

    def _expire(self, transaction: Transaction, models: Models) -> list[DataFrame]:
        """Delete versions past the raw retention cutoff, drop the fallback table, and return its unexpired rows."""
        unexpired = f"loaded_at >= {literal(datetime.fromisoformat(models.sources.expired_before(self.domain.raw_table)))}"
        transaction.replace(self.table, transaction.read(self.table).filter(unexpired))
        fallback_dfs = (
            [transaction.read(self.runners_up).filter(unexpired)]
            if self.is_dated
            else []
        )
        transaction.drop(self.runners_up)
        return fallback_dfs


def _filter_known_customers(latest: DataFrame, models: Models) -> DataFrame:
    return semi_join_parent(
        latest.drop("id"), models.known_customers(), ["customer_id"]
    )


LATEST_CUSTOMERS = LatestVersionTable(
    "latest_customers",
    CUSTOMERS,
    staging.customer_versions,
    lambda latest, _: latest.drop("version_at", "id"),
    is_dated=True,
)
LATEST_TRANSACTIONS = LatestVersionTable(
    "latest_transactions",
    TRANSACTIONS,
    staging.transaction_versions,
    lambda latest, models: staging.stage_transactions(latest, models.stg_accounts),
    is_dated=True,
)
LATEST_ACCOUNTS = LatestVersionTable(
    "latest_accounts", ACCOUNTS, staging.account_versions, _filter_known_customers
)
LATEST_PRODUCT_EVENTS = LatestVersionTable(
    "latest_product_events",
    PRODUCT_EVENTS,
    staging.event_versions,
    _filter_known_customers,
)
LATEST_KYC_APPLICATIONS = LatestVersionTable(
    "latest_kyc_applications",
    KYC_APPLICATIONS,
    staging.kyc_versions,
    _filter_known_customers,
)

LATEST_TABLES_BY_MODEL = {
    table.domain.staging_model: table
    for table in (
        LATEST_CUSTOMERS,
        LATEST_ACCOUNTS,
        LATEST_TRANSACTIONS,
        LATEST_PRODUCT_EVENTS,
        LATEST_KYC_APPLICATIONS,
    )
}

# Stored alongside the raw tables, so a load can check referential integrity without parsing every customer.
CUSTOMER_IDS = LatestVersionTable(
    "customer_ids",
    CUSTOMERS,
    staging.customer_sightings,
    lambda df, _: df.select("customer_id"),
)


class IncrementalModels(Models):
    """A `Models` variant that incrementally updates staging models on access, within the given transaction."""

    def __init__(self, models: Models, transaction: Transaction):
        super().__init__(models.sources, models.as_of, models.loaded_until)
        self._transaction = transaction

    def has_table(self, name: str) -> bool:
        return name in LATEST_TABLES_BY_MODEL

    def resolve(self, model: Model) -> DataFrame:
        latest_table = LATEST_TABLES_BY_MODEL.get(model.name)
        return (
            latest_table.catch_up(self._transaction, self)
            if latest_table
            else model.plan(self)
        )

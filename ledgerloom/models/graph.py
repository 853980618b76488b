"""The model dependency graph. Accessing a model on `Models` builds its plan and resolves its upstream models."""

from collections.abc import Callable, Collection, Sequence
from datetime import UTC, datetime
from enum import StrEnum
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.errors import InvalidRequest
from ledgerloom.functions.sql import literal
from ledgerloom.models import (
    accounts,
    customers,
    export,
    finance,
    growth,
    product,
    risk,
    staging,
    transactions,
)
from ledgerloom.operators.frames import from_rows
from ledgerloom.operators.history import as_open_versions
from ledgerloom.operators.joins import semi_join_parent
from ledgerloom.session import checkpoint, run_concurrently
from ledgerloom.sources.lookups import (
    LOOKUP_COLUMNS,
    read_code_list,
    lookup,
    lookup_table_name,
)
from ledgerloom.sources.schemas import SOURCE_SCHEMAS
from ledgerloom.sources.spans import Span
from ledgerloom.sources.tables import ParquetFolder, Tables


class Layer(StrEnum):
    STAGING = "staging"
    INTERMEDIATE = "intermediate"
    HISTORY = "history"
    MART = "mart"
    # Filtered, projected or relabelled views of the other models, for BI tools and analysts.
    EXTRACT = "extract"


class Model:
    """Decorator that registers a `Models` method as a model and exposes it as a lazy, memoized attribute."""

    def __init__(self, layer: Layer, *key: str):
        self.layer = layer
        self.key = key

    def __call__(self, plan: Callable[["Models"], DataFrame]) -> "Model":
        self.name = plan.__name__
        self.plan = plan
        return self

    def __get__(self, models: "Models", owner: type | None = None) -> DataFrame:
        return self if models is None else models.get(self.name)


class Models:
    """The model graph for a set of source tables.

    `as_of` is the reference time for age calculations. If `loaded_until` is set, raw rows loaded after it are ignored.
    """

    def __init__(
        self,
        sources: Tables,
        as_of: datetime | None = None,
        loaded_until: datetime | None = None,
    ):
        self.spark = sources.spark
        self.sources = sources
        self.as_of = as_of or loaded_until or datetime.now(UTC)
        self.loaded_until = loaded_until
        self._resolved: dict[str, DataFrame] = {}
        self._locks = {name: Lock() for name in MODELS}

    def get(self, name: str) -> DataFrame:
        model = model_named(name)
        with self._locks[name]:
            if name not in self._resolved:
                self._resolved[name] = self.resolve(model)
            return self._resolved[name]

    def get_all(self, names: Sequence[str]) -> dict[str, DataFrame]:
        """Resolve several models concurrently. Each blocks only on its own dependencies."""
        return dict(
            zip(names, run_concurrently(self.spark, self.get, names), strict=True)
        )

    def resolve(self, model: Model) -> DataFrame:
        """Build the model's plan. Subclasses override this to materialize the model or read its stored table."""
        return model.plan(self)

    def raw(self, table: str, *spans: Span) -> DataFrame:
        df = self.sources.read(table, *spans)
        return (
            df.filter(f"loaded_at <= {literal(self.loaded_until)}")
            if self.loaded_until
            else df
        )

    def lookup_source(self, code_set: str) -> Tables:
        return self.sources

    def lookup(self, code_set: str) -> DataFrame:
        return lookup(self.lookup_source(code_set), code_set)

    def relation(self, name: str) -> DataFrame:
        """Return the model, lookup table or raw table with the given name."""
        for code_set in LOOKUP_COLUMNS:
            if name == lookup_table_name(code_set):
                return read_code_list(self.lookup_source(code_set), code_set)
        return self.get(name) if name in MODELS else self.raw(name)

    def has_table(self, name: str) -> bool:
        """Return whether the model is materialized, so that reading it requires only a scan."""
        return False

    # Cheaper alternatives to some models. Candidates may include orphan rows and are meant for consumers that
    # join the parent table anyway. Events may omit their properties.

    def known_customers(self) -> DataFrame:
        if self.has_table("stg_customers"):
            return self.stg_customers.selectExpr("customer_id")
        return staging.customer_ids(self.raw("raw_customers"))

    def candidate_transactions(self) -> DataFrame:
        if self.has_table("stg_transactions"):
            return self.stg_transactions
        return staging.latest_transactions(self.raw("raw_transactions"))

    def candidate_events(self) -> DataFrame:
        if self.has_table("stg_product_events"):
            return self.stg_product_events
        return staging.latest_events(
            self.raw("raw_product_events"), with_properties=False
        )

    def plain_events(self) -> DataFrame:
        if self.has_table("stg_product_events"):
            return self.stg_product_events
        return staging.stage_product_events(
            self.candidate_events(), self.known_customers()
        )

    def export_timeline(self) -> DataFrame:
        return export.export_timeline(self.plain_events(), self.stg_kyc_applications)

    def daily_sums(self) -> DataFrame:
        return finance.daily_sums(self.transaction_facts)

    @Model(Layer.STAGING, "customer_id")
    def stg_customers(self) -> DataFrame:
        return staging.stage_customers(self.raw("raw_customers"))

    @Model(Layer.STAGING, "account_id")
    def stg_accounts(self) -> DataFrame:
        return staging.stage_accounts(self.raw("raw_accounts"), self.known_customers())

    @Model(Layer.STAGING, "merchant_id")
    def stg_merchants(self) -> DataFrame:
        """Stage merchants from a usable raw table, falling back to placeholders from transactions, then to no rows."""
        columns = (
            self.sources.columns("raw_merchants")
            if self.sources.exists("raw_merchants")
            else []
        )
        if staging.MERCHANT_SOURCE_COLUMNS.issubset(columns):
            return staging.stage_merchants(self.raw("raw_merchants"))
        if self.sources.exists("raw_transactions"):
            return staging.derive_merchants(self.raw("raw_transactions"))
        return staging.stage_merchants(
            from_rows(self.spark, [], SOURCE_SCHEMAS["raw_merchants"])
        )

    @Model(Layer.STAGING, "transaction_id")
    def stg_transactions(self) -> DataFrame:
        latest = staging.latest_transactions(self.raw("raw_transactions"))
        return staging.stage_transactions(latest, self.stg_accounts)

    @Model(Layer.STAGING, "event_id")
    def stg_product_events(self) -> DataFrame:
        latest = staging.latest_events(self.raw("raw_product_events"))
        return staging.stage_product_events(latest, self.known_customers())

    @Model(Layer.STAGING, "kyc_application_id")
    def stg_kyc_applications(self) -> DataFrame:
        return staging.stage_kyc_applications(
            self.raw("raw_kyc_applications"), self.known_customers()
        )

    @Model(Layer.INTERMEDIATE, "customer_id")
    def customer_kyc_status(self) -> DataFrame:
        return risk.customer_kyc_status(self.stg_kyc_applications)

    @Model(Layer.INTERMEDIATE, "customer_id")
    def customer_profile(self) -> DataFrame:
        return customers.customer_profile(
            self.stg_customers, self.customer_kyc_status, self.as_of
        )

    @Model(Layer.INTERMEDIATE, "account_id")
    def account_enriched(self) -> DataFrame:
        return accounts.account_enriched(self.labelled_accounts, self.customer_profile)

    @Model(Layer.INTERMEDIATE, "transaction_id")
    def transactions_enriched(self) -> DataFrame:
        facts = transactions.transaction_facts(self.candidate_transactions())
        return transactions.enrich_owned_transactions(
            facts, self.customer_accounts, self.merchant_directory, self.lookup
        )

    @Model(Layer.INTERMEDIATE, "transaction_date", "currency")
    def daily_finance_kpis(self) -> DataFrame:
        return finance.daily_finance_kpis(self.transaction_facts)

    @Model(Layer.INTERMEDIATE, "activity_date", "customer_id", "platform")
    def daily_user_activity(self) -> DataFrame:
        """Aggregate events before filtering to known customers, so the semi join processes far fewer rows."""
        activity = product.daily_user_activity(self.candidate_events())
        return semi_join_parent(activity, self.known_customers(), ["customer_id"])

    @Model(Layer.INTERMEDIATE, "kyc_application_id")
    def kyc_funnel(self) -> DataFrame:
        return risk.kyc_funnel(self.stg_kyc_applications)

    # By default, history models return the initial snapshot. A warehouse updates them incrementally on each run.

    @Model(Layer.HISTORY, "customer_id", "valid_from")
    def snapshot_customers(self) -> DataFrame:
        return as_open_versions(self.stg_customers, "updated_at")

    @Model(Layer.HISTORY, "transaction_id", "valid_from")
    def snapshot_transactions(self) -> DataFrame:
        return as_open_versions(self.stg_transactions, "updated_at")

    @Model(Layer.MART, "customer_id")
    def dim_customer_current(self) -> DataFrame:
        return customers.dim_customer_current(self.stg_customers, self.as_of)

    @Model(Layer.MART, "account_id", "transaction_id")
    def customer_account_summary(self) -> DataFrame:
        return transactions.customer_account_summary(
            self.customer_accounts, self.transaction_facts
        )

    @Model(Layer.MART, "transaction_id")
    def transactions_current(self) -> DataFrame:
        return transactions.transactions_current(self.transaction_facts, self.lookup)

    @Model(Layer.MART, "transaction_date", "currency")
    def daily_finance_metrics(self) -> DataFrame:
        return finance.daily_finance_metrics(self.daily_sums())

    @Model(Layer.MART, "transaction_date")
    def daily_transaction_metrics(self) -> DataFrame:
        return finance.daily_transaction_metrics(self.daily_sums())

    @Model(Layer.MART, "merchant_id", "merchant_category")
    def merchant_performance(self) -> DataFrame:
        return finance.merchant_performance(
            self.transaction_facts, self.merchant_directory, self.lookup
        )

    @Model(Layer.MART, "customer_id")
    def customer_activation(self) -> DataFrame:
        return growth.customer_activation(
            self.stg_customers,
            self.customer_kyc_status,
            self.stg_accounts,
            self.stg_transactions,
        )

    @Model(Layer.MART, "signup_date", "signup_channel")
    def signup_funnel(self) -> DataFrame:
        return growth.signup_funnel(self.customer_activation)

    @Model(Layer.MART, "activity_date", "platform")
    def daily_active_users(self) -> DataFrame:
        return product.daily_active_users(self.daily_user_activity)

    @Model(Layer.MART, "event_date")
    def daily_product_activity(self) -> DataFrame:
        return product.daily_product_activity(self.plain_events())

    @Model(Layer.MART, "submitted_date", "kyc_status", "kyc_level")
    def kyc_risk(self) -> DataFrame:
        return risk.kyc_risk(self.kyc_funnel)

    @Model(Layer.MART, "customer_id")
    def customer_risk_summary(self) -> DataFrame:
        return risk.customer_risk_summary(self.stg_customers, self.snapshot_customers)

    @Model(Layer.MART, "insert_id")
    def events_export(self) -> DataFrame:
        return export.events_export(self.stg_product_events, self.stg_kyc_applications)

    @Model(Layer.EXTRACT, "customer_id")
    def customer_basics(self) -> DataFrame:
        return customers.customer_basics(self.stg_customers)

    @Model(Layer.EXTRACT, "customer_id")
    def customer_directory(self) -> DataFrame:
        return customers.customer_directory(self.customer_profile)

    @Model(Layer.EXTRACT, "customer_id", "valid_from")
    def dim_customer_history(self) -> DataFrame:
        return customers.dim_customer_history(self.snapshot_customers)

    @Model(Layer.EXTRACT, "account_id")
    def labelled_accounts(self) -> DataFrame:
        return accounts.labelled_accounts(self.stg_accounts, self.lookup)

    @Model(Layer.EXTRACT, "account_id")
    def customer_accounts(self) -> DataFrame:
        return accounts.customer_accounts(self.labelled_accounts, self.customer_basics)

    @Model(Layer.EXTRACT, "account_id")
    def account_directory(self) -> DataFrame:
        return self.account_enriched.drop("signup_channel")

    @Model(Layer.EXTRACT, "merchant_id")
    def merchant_directory(self) -> DataFrame:
        return transactions.merchant_directory(self.stg_merchants)

    @Model(Layer.EXTRACT, "transaction_id")
    def transaction_facts(self) -> DataFrame:
        return transactions.transaction_facts(self.stg_transactions)

    @Model(Layer.EXTRACT, "transaction_id")
    def transaction_details(self) -> DataFrame:
        return transactions.transaction_details(self.transactions_enriched)

    @Model(Layer.EXTRACT, "transaction_id")
    def daily_transactions(self) -> DataFrame:
        return transactions.daily_transactions(self.transactions_enriched)

    @Model(Layer.EXTRACT, "transaction_id")
    def failed_transactions(self) -> DataFrame:
        return transactions.failed_transactions(self.transactions_enriched)

    @Model(Layer.EXTRACT, "transaction_id", "valid_from")
    def transaction_status_history(self) -> DataFrame:
        return transactions.transaction_status_history(self.snapshot_transactions)

    @Model(Layer.EXTRACT, "chart", "label")
    def transaction_dashboard(self) -> DataFrame:
        return finance.transaction_dashboard(self.transactions_current)


MODELS: dict[str, Model] = {
    name: value for name, value in vars(Models).items() if isinstance(value, Model)
}


class SharedModels(Models):
    """A model graph that checkpoints the `shared` models on first access to avoid recomputing them on reuse."""

    def __init__(
        self, sources: Tables, shared: Collection[str], as_of: datetime | None = None
    ):
        super().__init__(sources, as_of)
        self._shared = shared

    def has_table(self, name: str) -> bool:
        return name in self._shared

    def resolve(self, model: Model) -> DataFrame:
        df = model.plan(self)
        return checkpoint(df) if self.has_table(model.name) else df


def model_named(name: str) -> Model:
    if name not in MODELS:
        raise InvalidRequest(f"unknown model {name!r}")
    return MODELS[name]


def models_in(*layers: Layer) -> list[str]:
    return [name for name, model in MODELS.items() if model.layer in layers]


def open_models(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> Models:
    """Create the model graph for a directory of Parquet source tables."""
    return Models(ParquetFolder(spark, data_dir), as_of)

"""Publish marts as plain Parquet folders for dashboards and other consumers that don't use this library."""

from collections.abc import Sequence
from threading import Lock

from pyspark.sql import DataFrame

from ledgerloom.models.graph import Layer, Model, Models, models_in
from ledgerloom.session import checkpoint
from ledgerloom.sources.files import Folder, escape_glob
from ledgerloom.sources.publishing import Publication
from ledgerloom.sources.tables import Tables

REPORTING_MARTS = (
    *models_in(Layer.MART),
    "daily_finance_kpis",
    "snapshot_customers",
    "snapshot_transactions",
    "customer_directory",
    "account_directory",
    "transaction_details",
    "daily_transactions",
)


class _DraftModels(Models):
    """A `Models` wrapper that writes each named model to a draft folder on first access.

    Downstream marts read the drafts of their dependencies. The daily sums and `customer_accounts` are each read
    twice, so they are checkpointed to avoid recomputation.
    """

    def __init__(self, models: Models, draft_folder: Folder, names: Sequence[str]):
        super().__init__(models.sources, models.as_of, models.loaded_until)
        self._models = models
        self._draft = draft_folder
        self._names = names
        self._daily_sums: DataFrame | None = None
        self._daily_sums_lock = Lock()

    def has_table(self, name: str) -> bool:
        return self._models.has_table(name)

    def lookup_source(self, code_set: str) -> Tables:
        return self._models.lookup_source(code_set)

    def daily_sums(self) -> DataFrame:
        with self._daily_sums_lock:
            if self._daily_sums is None:
                self._daily_sums = checkpoint(super().daily_sums())
            return self._daily_sums

    def resolve(self, model: Model) -> DataFrame:
        is_view = model.layer is Layer.MART and not self.has_table(model.name)
        df = model.plan(self) if is_view else self._models.get(model.name)
        if model.name not in self._names:
            return checkpoint(df) if model is Models.customer_accounts else df
        draft_uri = self._draft.uri_of(model.name)
        df.write.parquet(draft_uri)
        return self.spark.read.schema(df.schema).parquet(escape_glob(draft_uri))


def publish_marts(
    models: Models, location: str, names: Sequence[str] = REPORTING_MARTS
) -> dict[str, str]:
    """Overwrite `<location>/<name>` with each mart, and return the output URIs by mart name.

    No published mart is replaced until all drafts are written. If a run is interrupted after that point, the next run
    finishes that publication first.
    """
    destination = Folder(models.spark, location)
    publication = Publication(models.spark, destination)
    _DraftModels(models, publication.draft, names).get_all(names)
    publication.finish(names)
    return {name: destination.uri_of(name) for name in names}

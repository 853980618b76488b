"""Command-line interface for scheduled jobs. Exits with 1 if a data quality check fails, 2 for an invalid request.

Each `@command` function is a subcommand, and each of its parameters maps to an entry in `OPTIONS`.
"""

import argparse
import importlib
import inspect
import re
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from ledgerloom.delivery import sync
from ledgerloom.delivery.payloads import get_pending_events
from ledgerloom.delivery.receivers import FolderReceiver
from ledgerloom.domains import Domain, domain_named
from ledgerloom.errors import CheckFailed, InvalidRequest, LedgerloomError
from ledgerloom.ingest import code_lists, loaders, publish, reconcile, validation
from ledgerloom.models.graph import MODELS, Layer, Models, models_in
from ledgerloom.plans import cycles, incremental, maintenance, marts, snapshots
from ledgerloom.plans.warehouse import WarehouseModels, build_warehouse
from ledgerloom.quality import freshness, integrity, suite
from ledgerloom.session import start_session
from ledgerloom.sources.landing import Batch, LandingFolder
from ledgerloom.sources.schemas import SOURCE_SCHEMAS
from ledgerloom.sources.store import TARGET_FILE_BYTES, TableStore
from ledgerloom.sources.tables import ParquetFolder
from ledgerloom.streaming.ingest import ingest_files
from ledgerloom.streaming.jobs import STREAMS
from ledgerloom.streaming.sink import StoreSink

QUERY_PACKAGES = (
    "ingest",
    "models",
    "plans",
    "quality",
    "delivery",
    "analytics",
    "streaming",
    "learning",
)
MAX_DISPLAY_ROWS = 200
MAX_HORIZONTAL_COLUMNS = 30


@dataclass(frozen=True)
class Output:
    """Writes a command's results to a Parquet folder, or prints the first rows if no folder is set."""

    folder: str | None = None

    def __call__(self, rows: DataFrame, part: str = "") -> DataFrame:
        """Write or print `rows`. Commands with multiple results pass a `part` for each, used as the subfolder name."""
        if self.folder:
            rows.write.parquet(f"{self.folder}/{part}")
        else:
            rows.show(
                MAX_DISPLAY_ROWS,
                truncate=False,
                vertical=len(rows.columns) > MAX_HORIZONTAL_COLUMNS,
            )
        return rows


OPTIONS = {
    "landing": {"help": "folder of landed JSON Lines objects"},
    "raw": {"help": "store of the raw tables and lookup lists"},
    "warehouse": {"help": "store of the models"},
    "delivery": {"help": "store of the delivery log and the product models"},
    "store": {"help": "any store"},
    "location": {"help": "folder in which each mart is a Parquet folder of its name"},
    "source": {"help": "folder of Parquet source tables"},
    "csv": {"help": "folder with one NAME.csv per lookup list"},
    "outbox": {"help": "URI of the folder into which requests are dropped"},
    "output": {
        "type": Output,
        "default": Output(),
        "required": False,
        "help": "write all rows here as Parquet",
    },
    "dt": {"type": date.fromisoformat, "help": "the batch's date"},
    "first_day": {"type": date.fromisoformat},
    "last_day": {"type": date.fromisoformat},
    "tables": {"nargs": "+", "metavar": "TABLE"},
    "target_bytes": {"type": int, "help": "the size of file to aim at"},
    "batch_id": {"help": "YYYYMMDD_HHMM"},
    "domain": {"type": domain_named},
    "key": {"help": "an object key, or 'latest'"},
    "prefix": {"help": "list only keys that start like this"},
    "expected_customers": {"type": int},
    "expected_transactions": {"type": int},
    "layer": {"type": Layer, "choices": list(Layer)},
    "model": {"choices": list(MODELS), "metavar": "MODEL"},
    "name": {"help": "name of a ready-made query"},
    "job": {"choices": list(STREAMS)},
    "interval": {
        "help": "keep running with micro-batches this far apart, such as '1 minute'"
    },
    "statement": {"help": "a query in Spark SQL"},
    "now": {
        "type": datetime.fromisoformat,
        "help": "the current time, UTC unless it has an offset",
    },
    "until": {
        "type": datetime.fromisoformat,
        "help": "ignore raw rows loaded after this time",
    },
    "start": {
        "type": datetime.fromisoformat,
        "help": "send no events from before this time",
    },
    "export_table": {},
    "batch_size": {"type": int, "help": "events per request"},
    "full_refresh": {"action": "store_true"},
    "dry_run": {"action": "store_true"},
    "replace": {
        "action": "store_true",
        "help": "put new records in place of a batch's published ones",
    },
}

# Maps each storage location option to the class used to open it.
STORAGE_TYPES = {
    "landing": LandingFolder,
    "raw": TableStore,
    "warehouse": TableStore,
    "delivery": TableStore,
    "store": TableStore,
    "source": ParquetFolder,
}

COMMANDS: dict[str, Callable[..., None]] = {}


def command(run: Callable[..., None]) -> Callable[..., None]:
    COMMANDS[run.__name__.replace("_", "-")] = run
    return run


@command
def validate(
    landing: LandingFolder,
    raw: TableStore,
    output: Output,
    dt: date | None = None,
    batch_id: str | None = None,
    expected_customers: int | None = None,
    expected_transactions: int | None = None,
) -> None:
    """Validate one or all landed batches, and fail if there are errors."""
    report = validation.validate_batches(
        raw,
        landing,
        _parse_batch(dt, batch_id),
        expected_customers,
        expected_transactions,
    )
    output(report)
    _require_empty(report.filter("total_errors > 0"), "batches have errors")


@command
def ingest_batch(
    landing: LandingFolder,
    raw: TableStore,
    output: Output,
    dt: date | None = None,
    batch_id: str | None = None,
) -> None:
    """Atomically load one or all batches into the six raw tables."""
    report = loaders.ingest_batches(raw, landing, _parse_batch(dt, batch_id))
    output(report.orderBy("batch_id", "table_name"), "tables")
    batches = report.selectExpr(
        "dt", "batch_id", "status = 'loaded' AS is_loaded"
    ).distinct()
    if raw.current().exists(loaders.BATCH_INTEGRITY):
        output(
            raw.read(loaders.BATCH_INTEGRITY).join(
                batches.filter("is_loaded"), "batch_id", "left_semi"
            ),
            "integrity",
        )
    _require_empty(batches.filter("NOT is_loaded"), "batches were refused")


@command
def reload_batch(
    landing: LandingFolder, raw: TableStore, dt: date, batch_id: str, output: Output
) -> None:
    """Reload a batch from the landing zone, replacing its rows in the raw tables."""
    if output(
        loaders.reload_batches(raw, landing, Batch(dt, batch_id)).filter("replaced")
    ).isEmpty():
        raise CheckFailed(f"batch {batch_id} was refused")


@command
def ingest_folder(
    landing: LandingFolder,
    raw: TableStore,
    output: Output,
    domain: Domain | None = None,
) -> None:
    """Backfill from every landed object, and list the rejected objects."""
    output(loaders.ingest_folder(raw, landing, domain).refused)


@command
def ingest_object(
    landing: LandingFolder,
    raw: TableStore,
    domain: Domain,
    output: Output,
    key: str = loaders.LATEST,
) -> None:
    """Load one object for a domain, and show its batch's validation result."""
    report = output(loaders.ingest_objects(raw, landing, {domain: key}), "object")
    output(
        raw.read(loaders.BATCH_VERDICTS).join(report, "batch_id", "left_semi"),
        "verdict",
    )
    _require_empty(report.filter("status = 'failed'"), "objects were refused")


@command
def ingest_customers(landing: LandingFolder, raw: TableStore, output: Output) -> None:
    """Load all customer objects, including manually uploaded and legacy ones."""
    output(loaders.ingest_customers(raw, landing))


@command
def list_files(landing: LandingFolder, output: Output, prefix: str = "") -> None:
    """List landed files with their size and modification time."""
    output(landing.files(prefix).orderBy("key"))


@command
def publish_lines(
    source: ParquetFolder, landing: LandingFolder, output: Output, replace: bool = False
) -> None:
    """Write the records of a landing_lines table to a landing zone. Changing an existing batch requires --replace."""
    publish.publish_records(source.read("landing_lines"), landing, replace)
    output(publish.build_folder_manifest(landing))


@command
def correct_accounts(
    landing: LandingFolder,
    dt: date | None = None,
    batch_id: str | None = None,
    replace: bool = False,
) -> None:
    """Fill in missing subtypes and tiers for published accounts, and print the folders that were replaced."""
    for folder in publish.fill_account_defaults(
        landing, _parse_batch(dt, batch_id), replace
    ):
        print(folder)


@command
def reconcile_landing(landing: LandingFolder, raw: TableStore, output: Output) -> None:
    """Reconcile every landed object against its rows in the raw tables."""
    output(
        reconcile.reconcile_objects(landing.all_lines(), raw.current()).orderBy(
            "object_key"
        )
    )


@command
def load_lookups(csv: str, raw: TableStore, output: Output) -> None:
    """Overwrite the lookup tables from CSV files. The warehouse picks them up on its next build."""
    output(code_lists.load_code_lists(raw, csv))


@command
def adopt_tables(source: ParquetFolder, store: TableStore) -> None:
    """Initialise a store from existing Parquet tables, skipping any that are already in the store."""
    maintenance.adopt_tables(
        source, store, [name for name in SOURCE_SCHEMAS if source.exists(name)]
    )


@command
def build(
    raw: TableStore,
    warehouse: TableStore,
    output: Output,
    layer: Layer | None = None,
    model: str | None = None,
    now: datetime | None = None,
) -> None:
    """Rebuild the whole warehouse, one layer or one model."""
    if layer and model:
        raise InvalidRequest("give a layer or a model, not both")
    model_names = [model] if model else models_in(layer) if layer else list(MODELS)
    output(build_warehouse(raw.current(), warehouse, model_names, now))


@command
def evening(
    raw: TableStore,
    warehouse: TableStore,
    output: Output,
    until: datetime | None = None,
) -> None:
    """Run the evening cycle, and list the key tests that failed."""
    output(
        cycles.run_evening_cycle(raw.current(), warehouse, until).filter("NOT passed")
    )


@command
def publish_marts(
    raw: TableStore, warehouse: TableStore, location: str, now: datetime | None = None
) -> None:
    """Publish the warehouse's marts as Parquet for downstream consumers, and print their folders."""
    for folder in marts.publish_marts(
        WarehouseModels(raw.current(), warehouse.current(), now), location
    ).values():
        print(folder)


@command
def advance(
    raw: TableStore,
    warehouse: TableStore,
    until: datetime | None = None,
    full_refresh: bool = False,
) -> None:
    """Upsert newly loaded transactions into the two incremental tables."""
    incremental.run_incremental(
        Models(raw.current(), loaded_until=until), warehouse, full_refresh
    )


@command
def snapshot(
    raw: TableStore, warehouse: TableStore, until: datetime | None = None
) -> None:
    """Record customer and transaction changes in the snapshot history tables."""
    models = Models(raw.current(), loaded_until=until)
    snapshots.run_customer_snapshot(models, warehouse)
    snapshots.run_transaction_snapshot(models, warehouse)


@command
def landing_to_finance(
    landing: LandingFolder, raw: TableStore, warehouse: TableStore, output: Output
) -> None:
    """Load all landed data and refresh the daily finance metrics."""
    result = cycles.landing_to_finance(landing, raw, warehouse)
    output(result.refused, "refused")
    output(
        result.figures.orderBy("transaction_date", "currency", ascending=[False, True]),
        "figures",
    )


@command
def reset(
    landing: LandingFolder, raw: TableStore, warehouse: TableStore, output: Output
) -> None:
    """Overwrite the raw tables from the landing zone and rebuild staging."""
    output(cycles.reset_and_reload(landing, raw, warehouse))


@command
def sync_events(
    raw: TableStore,
    delivery: TableStore,
    outbox: str,
    start: datetime,
    output: Output,
    export_table: str = sync.Delivery.export_table,
    batch_size: int = sync.Delivery.request_size,
    dry_run: bool = False,
) -> None:
    """Refresh the product models and send the oldest pending events. Fail if they aren't accepted."""
    config = sync.Delivery(FolderReceiver(outbox), start, export_table, batch_size)
    results = output(
        sync.run_hourly_sync(raw.current(), delivery, config, dry_run=dry_run)
    )
    if not dry_run:
        sync.require_accepted(results)


@command
def sync_backlog(
    raw: TableStore,
    delivery: TableStore,
    outbox: str,
    start: datetime,
    output: Output,
    batch_size: int = sync.Delivery.request_size,
) -> None:
    """Send every pending event, and show the resulting delivery status."""
    exported_events = WarehouseModels(raw.current(), delivery.current()).events_export
    config = sync.Delivery(FolderReceiver(outbox), start, request_size=batch_size)
    results = sync.send_backlog(
        get_pending_events(exported_events, sync.read_log(delivery), start),
        delivery,
        config,
    )
    output(sync.status_report(sync.read_log(delivery), start))
    sync.require_accepted(results)


@command
def retry_events(
    raw: TableStore,
    delivery: TableStore,
    outbox: str,
    start: datetime,
    output: Output,
    batch_size: int = sync.Delivery.request_size,
) -> None:
    """Retry failed events and report delivery status across all events. Fail if any retry fails."""
    exported_events = WarehouseModels(raw.current(), delivery.current()).events_export
    config = sync.Delivery(FolderReceiver(outbox), start, request_size=batch_size)
    sync.require_accepted(
        output(sync.retry_failed(exported_events, delivery, config)).filter("resent")
    )


@command
def check_freshness(
    raw: TableStore, output: Output, now: datetime | None = None
) -> None:
    """Fail if a raw table's last load is older than its freshness threshold."""
    freshness.require_fresh(
        output(freshness.source_freshness(raw.current(), now or datetime.now(UTC)))
    )


@command
def check_batch(raw: TableStore, batch_id: str) -> None:
    """Fail unless a loaded batch is complete and all its foreign keys resolve within the batch."""
    integrity.require_valid_batch(raw.current(), batch_id)


@command
def check_data(raw: TableStore, warehouse: TableStore, output: Output) -> None:
    """Run every data test and store the results. Fail if any test fails."""
    results = suite.run_suite(
        WarehouseModels(raw.current(), warehouse.current()), warehouse
    )
    suite.require_passed(output(results.filter("NOT passed")))


@command
def retention(
    raw: TableStore, output: Output, now: datetime | None = None, dry_run: bool = False
) -> None:
    """Delete raw rows that are past their retention period."""
    output(maintenance.apply_retention(raw, now or datetime.now(UTC), dry_run))


@command
def keep_batch(raw: TableStore, batch_id: str, output: Output) -> None:
    """Delete all customers, accounts and transactions except those in the given batch."""
    output(maintenance.keep_single_batch(raw, batch_id))


@command
def withdraw(
    raw: TableStore, output: Output, batch_id: str | None = None, dt: date | None = None
) -> None:
    """Delete one batch, or one day, from all six raw tables."""
    output(maintenance.withdraw(raw, batch_id, dt))


@command
def repair_duplicates(raw: TableStore, output: Output) -> None:
    """Deduplicate the raw tables, and list the removed duplicates."""
    output(maintenance.remove_duplicates(raw))


@command
def migrate(raw: TableStore, domain: Domain) -> None:
    """Add missing envelope columns to a manually created raw table."""
    maintenance.migrate_raw_table(raw, domain, datetime.now(UTC)).printSchema()


@command
def compact(
    store: TableStore,
    tables: list[str] | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
    first_day: date | None = None,
    last_day: date | None = None,
) -> None:
    """Merge upserts, compact each day's small files, and print the paths that the store no longer needs."""
    maintenance.compact_tables(store, tables, target_bytes, first_day, last_day)
    for path in store.unused_paths():
        print(path)


@command
def stream(
    job: str, source: ParquetFolder, store: TableStore, interval: str | None = None
) -> None:
    """Run a streaming job over a raw table, resuming from its last checkpoint."""
    STREAMS[job](source, StoreSink(store, interval)).awaitTermination()


@command
def stream_landing(
    landing: LandingFolder, raw: TableStore, interval: str | None = None
) -> None:
    """Ingest files line by line as they land, resuming from the stream's last checkpoint."""
    ingest_files(landing, StoreSink(raw, interval)).awaitTermination()


@command
def sql(raw: TableStore, warehouse: TableStore, statement: str, output: Output) -> None:
    """Run a Spark SQL query that can reference any model or table in either store, including logs, by name."""
    tokens = set(re.findall(r"\w+", statement.lower()))
    raw_version = raw.current()
    warehouse_version = warehouse.current()
    for version in (raw_version, warehouse_version):
        for table in tokens.intersection(version.names()):
            version.read(table).createOrReplaceTempView(table)
    WarehouseModels(raw_version, warehouse_version).register_views(
        sorted(tokens & MODELS.keys())
    )
    output(warehouse.spark.sql(statement))


@command
def list_queries() -> None:
    """List the predefined queries and their descriptions."""
    for name, func in _discover_queries().items():
        print(f"{name:36}{func.__doc__}")


@command
def query(name: str, source: ParquetFolder, output: Output) -> None:
    """Run a predefined query over a folder of Parquet source tables."""
    if name not in _discover_queries():
        raise InvalidRequest(f"unknown query {name!r}")
    output(_discover_queries()[name](source.spark, source.folder.uri))


def main(argv: Sequence[str] | None = None) -> int:
    args = vars(_build_parser().parse_args(argv))
    handler = COMMANDS[args.pop("command")]
    try:
        stores = {
            name: STORAGE_TYPES[name](start_session(), args[name])
            for name in args.keys() & STORAGE_TYPES.keys()
        }
        handler(**args | stores)
    except LedgerloomError as error:
        print(f"ledgerloom: {error}", file=sys.stderr)
        return 1 if isinstance(error, CheckFailed) else 2
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("ledgerloom")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, handler in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for param in inspect.signature(handler).parameters.values():
            base_kwargs = (
                {"required": True}
                if param.default is param.empty
                else {"default": param.default}
            )
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}", **base_kwargs | OPTIONS[param.name]
            )
    return parser


def _discover_queries() -> dict[str, Callable[..., DataFrame]]:
    modules = [
        importlib.import_module(f"ledgerloom.{package}.queries")
        for package in QUERY_PACKAGES
    ]
    return {
        name: func
        for module in modules
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__ and not name.startswith("_")
    }


def _parse_batch(dt: date | None, batch_id: str | None) -> Batch | None:
    if (dt is None) != (batch_id is None):
        raise InvalidRequest(
            "give --dt and --batch-id together, or neither for all batches"
        )
    return Batch(dt, batch_id) if dt else None


def _require_empty(failures: DataFrame, message: str) -> None:
    if count := failures.count():
        raise CheckFailed(f"{count} {message}")

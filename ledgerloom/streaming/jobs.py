"""Registry of named streaming jobs that read from a folder of raw tables."""

from collections.abc import Callable

from pyspark.sql.streaming import StreamingQuery

from ledgerloom.models.graph import Models
from ledgerloom.sources.tables import ParquetFolder
from ledgerloom.streaming import state, totals
from ledgerloom.streaming.sink import StoreSink

STREAMS: dict[str, Callable[[ParquetFolder, StoreSink], StreamingQuery]] = {
    "transactions": lambda source, sink: state.track_transactions(
        source.stream("raw_transactions"), sink
    ),
    "events": lambda source, sink: state.deduplicate_events(
        source.stream("raw_product_events"), sink
    ),
    "customer-history": lambda source, sink: state.track_customer_history(
        source.stream("raw_customers"), sink
    ),
    "slot-activity": lambda source, sink: totals.count_slot_activity(
        source.stream("raw_product_events"), sink
    ),
    "daily-activity": lambda source, sink: totals.estimate_daily_activity(
        source.stream("raw_product_events"), sink
    ),
    "finance": lambda source, sink: totals.track_finance_kpis(
        source.stream("raw_transactions"), Models(source).stg_accounts, sink
    ),
}

"""Select pending events and build the JSON payloads that the analytics service expects."""

from datetime import datetime

from pyspark.sql import DataFrame

from ledgerloom.functions.canonical import json_object, sorted_struct
from ledgerloom.functions.payload import read_payload, text
from ledgerloom.functions.sql import literal
from ledgerloom.models.export import ALLOWED_PROPERTIES
from ledgerloom.operators.frames import project

# Sent with every event, overriding any event property of the same name.
_BASE_PROPERTIES = {
    "time": "unix_seconds(event_time)",
    "distinct_id": "distinct_id",
    "$insert_id": "insert_id",
    "source_event_id": "source_event_id",
    "event_source": "event_source",
    "pipeline_source": "'warehouse'",
}


def get_pending_events(
    exported_events: DataFrame, sync_log: DataFrame, start: datetime
) -> DataFrame:
    """Return events at or after `start` that aren't logged as delivered. `was_retry` flags those already attempted."""
    eligible_events = exported_events.filter(
        f"""event_time >= {literal(start)}
            AND insert_id IS NOT NULL AND event_name IS NOT NULL AND distinct_id IS NOT NULL"""
    )
    events_with_status = eligible_events.join(
        sync_log.selectExpr("insert_id", "sync_status"), "insert_id", "left"
    )
    pending_events = events_with_status.filter("sync_status IS DISTINCT FROM 'success'")
    return project(
        pending_events, *exported_events.columns, was_retry="sync_status IS NOT NULL"
    )


def with_payloads(events: DataFrame) -> DataFrame:
    """Replace `event_properties` with the JSON `payload`, enforcing the property allow-list for any source table."""
    properties = sorted_struct(
        {**{name: text(name) for name in ALLOWED_PROPERTIES}, **_BASE_PROPERTIES}
    )
    return read_payload(
        events.withColumnRenamed("event_properties", "payload"),
        [column for column in events.columns if column != "event_properties"],
        payload=json_object({"event": "event_name", "properties": properties}),
    )

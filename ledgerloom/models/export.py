"""The event stream exported from the warehouse to a product analytics service.

Event properties are built from an allow-list, so a new source field can't leak personal data.
"""

from pyspark.sql import DataFrame

from ledgerloom.functions.canonical import json_object
from ledgerloom.functions.payload import read_payload, text
from ledgerloom.functions.sql import comma_join, is_in, translate
from ledgerloom.operators.frames import derive, project, summarise, union_all

# Maps product events to their exported names. Unlisted events are not exported.
PRODUCT_MILESTONES = {
    "signup_completed": "User Registered",
    "kyc_submitted": "KYC Submitted",
    "pin_set": "PIN Set",
    "account_created": "Account Activated",
    "deposit_completed": "Account Activated",
    "transfer_started": "Transaction Started",
    "transfer_completed": "Transaction Completed",
    "crypto_buy_clicked": "Feature Used",
    "card_tapped": "Feature Used",
    "billpay_initiated": "Feature Used",
}

# Maps KYC application decisions to their exported event names.
KYC_DECISIONS = {"approved": "KYC Approved", "rejected": "KYC Rejected"}

ALLOWED_PROPERTIES = (
    "account_id",
    "account_type",
    "channel",
    "country",
    "event_source",
    "feature_name",
    "kyc_level",
    "kyc_status",
    "platform",
    "product_area",
    "raw_event_name",
    "session_id",
)


def _product_milestones(events: DataFrame) -> DataFrame:
    """Filter to the exported product events and map them to their exported names."""
    return derive(
        events.filter(
            f"{is_in('event_name', PRODUCT_MILESTONES)} AND event_timestamp IS NOT NULL"
        ),
        source_event_id="event_id",
        raw_event_name="event_name",
        event_name=translate("event_name", PRODUCT_MILESTONES),
        distinct_id="customer_id",
        event_time="event_timestamp",
        event_source="'stg_product_events'",
    )


def _kyc_milestones(applications: DataFrame) -> DataFrame:
    """Emit a submission event for each application, plus a decision event once it is approved or rejected."""
    decision = translate("kyc_status", KYC_DECISIONS)
    return project(
        applications,
        f"stack(2, 'KYC Submitted', submitted_at, {decision}, reviewed_at) AS (event_name, event_time)",
        "kyc_status",
        "kyc_level",
        "country",
        source_event_id="kyc_application_id",
        distinct_id="customer_id",
        event_source="'stg_kyc_applications'",
        channel="review_channel",
        product_area="'kyc'",
    ).filter("event_name IS NOT NULL AND event_time IS NOT NULL")


def _format_for_export(milestones: DataFrame) -> DataFrame:
    """Add JSON event properties and an `insert_id`, which the destination uses to deduplicate resent events."""
    key_exprs = [
        "source_event_id",
        "event_name",
        "distinct_id",
        "string(event_time) || '+00'",
        "event_source",
    ]
    return project(
        milestones,
        f"md5(concat_ws('||', {comma_join(key_exprs)})) AS insert_id",
        "source_event_id",
        "event_name",
        "distinct_id",
        "event_time",
        "event_source",
        event_properties=json_object(
            {name: name for name in milestones.columns if name in ALLOWED_PROPERTIES}
        ),
    )


def export_product_events(events: DataFrame) -> DataFrame:
    milestones = _product_milestones(events).withColumnRenamed(
        "event_properties", "payload"
    )
    payload_fields = {
        name: text(name)
        for name in ("channel", "account_type", "product_area", "country")
    }
    return _format_for_export(
        read_payload(milestones, milestones.columns, **payload_fields)
    )


def events_export(events: DataFrame, applications: DataFrame) -> DataFrame:
    return union_all(
        [
            export_product_events(events),
            _format_for_export(_kyc_milestones(applications)),
        ]
    )


def export_timeline(events: DataFrame, applications: DataFrame) -> DataFrame:
    """Return the user, name and time of each exported event, avoiding the cost of building event properties."""
    sources = (_product_milestones(events), _kyc_milestones(applications))
    return union_all(
        milestones.selectExpr("distinct_id", "event_name", "event_time")
        for milestones in sources
    )


def export_properties(exported: DataFrame) -> DataFrame:
    property_count = "size(json_object_keys(event_properties))"
    return project(
        exported, "insert_id", "event_properties", property_count=property_count
    )


def export_summary(exported: DataFrame) -> DataFrame:
    return summarise(
        exported,
        ["event_name"],
        event_count="count(*)",
        first_event_time="min(event_time)",
        last_event_time="max(event_time)",
    )

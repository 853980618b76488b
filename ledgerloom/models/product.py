"""Product usage metrics aggregated from app events."""

from pyspark.sql import DataFrame

from ledgerloom.functions.sql import is_in
from ledgerloom.operators.frames import summarise

# Events that indicate usage of each feature. Any event whose feature_name contains the feature also counts.
FEATURE_EVENTS = {
    "investment": ("investment_tab_viewed",),
    "card": ("card_screen_viewed",),
    "transfer": ("transfer_started", "transfer_completed"),
}

# Events with a dedicated daily count column.
KEY_EVENTS = (
    "signup_started",
    "signup_completed",
    "kyc_started",
    "kyc_submitted",
    "transfer_started",
    "transfer_completed",
)


def daily_user_activity(events: DataFrame) -> DataFrame:
    """Aggregate by day, customer and platform. A feature flag is null if its condition is null for every event."""
    usage_flags = {
        f"used_{feature}_feature": f"bool_or({is_in('event_name', names)} OR feature_name ILIKE '%{feature}%')"
        for feature, names in FEATURE_EVENTS.items()
    }
    return summarise(
        events,
        ["date(event_timestamp) AS activity_date", "customer_id", "platform"],
        event_count="count(*)",
        session_count="count(DISTINCT session_id)",
        first_event_at="min(event_timestamp)",
        last_event_at="max(event_timestamp)",
        **usage_flags,
    )


def daily_active_users(activity: DataFrame) -> DataFrame:
    """Count active users. The input is unique by day, customer and platform, so no distinct count is needed."""
    return summarise(
        activity,
        ["activity_date", "platform"],
        daily_active_users="count(*)",
        total_events="sum(event_count)",
        total_sessions="sum(session_count)",
        **{
            f"{feature}_feature_users": f"count_if(used_{feature}_feature)"
            for feature in FEATURE_EVENTS
        },
    )


def daily_product_activity(events: DataFrame) -> DataFrame:
    event_by_column = {"app_opens": "app_opened", **{name: name for name in KEY_EVENTS}}
    return summarise(
        events,
        ["date(event_timestamp) AS event_date"],
        event_count="count(*)",
        active_customers="count(DISTINCT customer_id)",
        sessions="count(DISTINCT session_id)",
        **{
            column: f"count_if(event_name = '{name}')"
            for column, name in event_by_column.items()
        },
    )

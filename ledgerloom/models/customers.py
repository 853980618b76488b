"""Customer dimensions and their history."""

from datetime import datetime

from pyspark.sql import DataFrame

from ledgerloom.functions.sql import literal
from ledgerloom.functions.times import whole_days_between, whole_years_between
from ledgerloom.models.staging import LAST_LOADED, LOAD_COLUMNS, customer_versions
from ledgerloom.operators.frames import derive, project
from ledgerloom.operators.history import with_validity
from ledgerloom.vocabulary import KYC_STATUSES

_SEGMENT_COLUMNS = (
    "signup_channel",
    "customer_segment",
    "employment_status",
    "income_band",
    "risk_segment",
)
_TRACKED_COLUMNS = ("kyc_status", "customer_segment", "risk_segment")


def customer_basics(customers: DataFrame) -> DataFrame:
    """Select the customer attributes used by the account and transaction models."""
    return customers.selectExpr(
        "customer_id",
        "kyc_status AS customer_status",
        "country",
        "created_at",
        "batch_id",
        "source_file_path",
        "loaded_at",
    )


def customer_profile(
    customers: DataFrame, kyc_status: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each customer with their latest KYC status, age and tenure. The KYC flags are never null."""
    as_of_date = f"date({literal(as_of)})"
    customer_details = customers.selectExpr(
        "customer_id",
        "first_name",
        "last_name",
        "email",
        "phone",
        "country",
        "city",
        "created_at",
        *_SEGMENT_COLUMNS,
        "date_of_birth",
    )
    return derive(
        customer_details.join(kyc_status, "customer_id", "left"),
        **{f"is_kyc_{status}": f"is_kyc_{status} IS TRUE" for status in KYC_STATUSES},
        customer_age=whole_years_between("date_of_birth", as_of_date),
        days_since_signup=f"datediff({as_of_date}, date(created_at))",
    ).drop("date_of_birth")


def customer_directory(profiles: DataFrame) -> DataFrame:
    """Select the profile columns exposed to BI tools, excluding phone, age and KYC details."""
    return profiles.selectExpr(
        "customer_id",
        "first_name",
        "last_name",
        "email",
        "country",
        "city",
        "created_at",
        *_SEGMENT_COLUMNS,
        "latest_kyc_status",
        "latest_kyc_level",
        "latest_risk_score",
        "is_kyc_approved",
        "days_since_signup",
    )


def dim_customer_current(customers: DataFrame, as_of: datetime) -> DataFrame:
    """Build the current customer dimension. KYC approval comes from the customer record, not the latest application."""
    return project(
        customers,
        "customer_id",
        "concat_ws(' ', first_name, last_name) AS full_name",
        "email",
        "country",
        "city",
        *_SEGMENT_COLUMNS,
        "kyc_status",
        "created_at",
        "updated_at",
        is_kyc_approved="kyc_status = 'approved'",
        customer_age_days=whole_days_between("created_at", literal(as_of)),
    )


def dim_customer_history(history: DataFrame) -> DataFrame:
    return history.selectExpr(
        "customer_id",
        "valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
        *_TRACKED_COLUMNS,
    )


def customer_states(raw_customers: DataFrame) -> DataFrame:
    """Select the tracked attributes of every raw version, using its `updated_at` as `valid_from`."""
    versions = customer_versions(raw_customers)
    return versions.selectExpr(
        "customer_id", "updated_at AS valid_from", *_TRACKED_COLUMNS, *LOAD_COLUMNS
    )


def build_full_history(states: DataFrame) -> DataFrame:
    """Build SCD Type 2 validity intervals for all states. Ties on `valid_from` keep the most recently loaded row."""
    return with_validity(states, "customer_id", LAST_LOADED)

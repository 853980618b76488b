"""Know Your Customer (KYC) and customer risk models."""

from pyspark.sql import DataFrame

from ledgerloom.functions.sql import mean, share
from ledgerloom.functions.times import micros_between
from ledgerloom.operators.frames import project, summarise
from ledgerloom.operators.versions import first_per_key
from ledgerloom.vocabulary import KYC_STATUSES

_HAS_STATUS = {status: f"kyc_status = '{status}'" for status in KYC_STATUSES}


def customer_kyc_status(applications: DataFrame) -> DataFrame:
    """Return each customer's latest KYC application. One with no review or submission time ranks as the latest."""
    order_by = [
        "coalesce(reviewed_at, submitted_at) DESC NULLS FIRST",
        "kyc_application_id DESC",
    ]
    return project(
        first_per_key(applications, ["customer_id"], order_by),
        "customer_id",
        latest_kyc_application_id="kyc_application_id",
        latest_kyc_status="kyc_status",
        latest_kyc_level="kyc_level",
        latest_risk_score="risk_score",
        latest_kyc_submitted_at="submitted_at",
        latest_kyc_reviewed_at="reviewed_at",
        **{f"is_kyc_{status}": condition for status, condition in _HAS_STATUS.items()},
    )


def kyc_funnel(applications: DataFrame) -> DataFrame:
    return project(
        applications,
        "kyc_application_id",
        "customer_id",
        "submitted_at",
        "reviewed_at",
        "kyc_status",
        "kyc_level",
        "risk_score",
        time_to_review_minutes=f"{micros_between('submitted_at', 'reviewed_at')} / 6e7",
        **{f"is_{status}": condition for status, condition in _HAS_STATUS.items()},
    )


def kyc_risk(funnel: DataFrame) -> DataFrame:
    outcomes = ("approved", "rejected", "manual_review", "pending")
    return summarise(
        funnel,
        ["date(submitted_at) AS submitted_date", "kyc_status", "kyc_level"],
        application_count="count(*)",
        avg_risk_score=mean("risk_score"),
        **{f"{outcome}_count": f"count_if(is_{outcome})" for outcome in outcomes},
        approval_rate=share("is_approved"),
        manual_review_rate=share("is_manual_review"),
    )


def customer_risk_summary(customers: DataFrame, history: DataFrame) -> DataFrame:
    """Summarise each customer's snapshot history, falling back to the current record where history is missing."""
    history_summary = summarise(
        history,
        ["customer_id"],
        versions="count(*)",
        earliest="min(valid_from)",
        latest="max(coalesce(valid_to, valid_from))",
        open_since="max(IF(valid_to IS NULL, valid_from, NULL))",
        ever_reviewed=f"bool_or({_HAS_STATUS['manual_review']})",
        ever_rejected=f"bool_or({_HAS_STATUS['rejected']})",
    )
    return project(
        customers.join(history_summary, "customer_id", "left"),
        "customer_id",
        current_kyc_status="kyc_status",
        current_risk_segment="risk_segment",
        first_seen_at="coalesce(earliest, created_at)",
        latest_seen_at="coalesce(latest, updated_at)",
        number_of_customer_versions="coalesce(versions, 1)",
        had_manual_review=f"coalesce(ever_reviewed, {_HAS_STATUS['manual_review']})",
        had_rejection=f"coalesce(ever_rejected, {_HAS_STATUS['rejected']})",
        latest_snapshot_valid_from="open_since",
    )

"""The bank's classification tasks. Train/test splits are time-based, so a model is always evaluated on later data."""

from datetime import date, datetime

from pyspark.sql import DataFrame

from ledgerloom import defaults
from ledgerloom.functions.sql import literal, is_in
from ledgerloom.learning.classifier import ClassificationTask
from ledgerloom.models.growth import with_first_transaction
from ledgerloom.operators.frames import project
from ledgerloom.operators.joins import join_dimension
from ledgerloom.vocabulary import FAILURE_STATUSES, SUCCESS_STATUSES

ACTIVATION_DAYS = 7

_SIGNUP_COLUMNS = ("signup_channel", "income_band", "employment_status", "country")
_PAYMENT_COLUMNS = (
    "currency",
    "transaction_type",
    "payment_method",
    "merchant_category",
    "risk_tier",
    "risk_segment",
)
_APPLICATION_COLUMNS = ("kyc_level", "document_type", "country")


def _identity_mapping(columns: tuple[str, ...]) -> dict[str, str]:
    return {column: column for column in columns}


ACTIVATION = ClassificationTask(
    outcome="activated",
    categories={
        **_identity_mapping(_SIGNUP_COLUMNS),
        "birth_decade": "year(date_of_birth) DIV 10",
    },
)

TRANSACTION_FAILURE = ClassificationTask(
    outcome="failed",
    categories={
        **_identity_mapping(_PAYMENT_COLUMNS),
        "amount_scale": "int(signum(amount) * ceil(log1p(abs(amount))))",
        "time_of_day": "hour(transaction_timestamp) DIV 3",
    },
)

KYC_REJECTION = ClassificationTask(
    outcome="rejected",
    categories={
        **_identity_mapping(_APPLICATION_COLUMNS),
        "is_scored": "risk_score IS NOT NULL",
    },
    # Clamp scores to [0, 100] and impute missing ones with the midpoint.
    numbers={"risk": "(least(greatest(coalesce(risk_score, 50), 0), 100) - 50) / 10"},
)


def build_activation_examples(
    customers: DataFrame,
    transactions: DataFrame,
    signup_range: tuple[date, date] = defaults.OBSERVED_SIGNUPS,
    test_start: datetime = defaults.SIGNUP_TEST_START,
) -> DataFrame:
    """Return customers who signed up in the date range, labelled by whether they transacted in their first week."""
    cohort = customers.filter(
        f"date(created_at) BETWEEN {literal(signup_range[0])} AND {literal(signup_range[1])}"
    )
    return project(
        with_first_transaction(cohort, transactions),
        "customer_id",
        *_SIGNUP_COLUMNS,
        "date_of_birth",
        split=f"IF(created_at < {literal(test_start)}, 'train', 'test')",
        activated=f"(days_to_activation < {ACTIVATION_DAYS}) IS TRUE",
    )


def build_failure_examples(
    transactions: DataFrame,
    merchants: DataFrame,
    customers: DataFrame,
    test_start: datetime = defaults.TRANSACTION_TEST_START,
) -> DataFrame:
    """Return successful and failed transactions, enriched with merchant risk tier and customer risk segment."""
    has_final_status = is_in("status", [*SUCCESS_STATUSES, *FAILURE_STATUSES])
    finalized = transactions.filter(
        f"transaction_timestamp IS NOT NULL AND {has_final_status}"
    )
    with_merchant_risk = join_dimension(
        finalized, merchants.selectExpr("merchant_id", "risk_tier"), ["merchant_id"]
    )
    return project(
        join_dimension(
            with_merchant_risk,
            customers.selectExpr("customer_id", "risk_segment"),
            ["customer_id"],
        ),
        "transaction_id",
        *_PAYMENT_COLUMNS,
        "amount",
        "transaction_timestamp",
        split=f"IF(transaction_timestamp < {literal(test_start)}, 'train', 'test')",
        failed=is_in("status", FAILURE_STATUSES),
    )


def build_rejection_examples(
    applications: DataFrame, test_start: datetime = defaults.SIGNUP_TEST_START
) -> DataFrame:
    """Return all KYC applications as examples. Those without a decision go in the scoring-only 'queue' split."""
    label_expr = (
        "CASE kyc_status WHEN 'rejected' THEN true WHEN 'approved' THEN false END"
    )
    return project(
        applications,
        "kyc_application_id",
        *_APPLICATION_COLUMNS,
        "risk_score",
        split=f"""CASE WHEN {label_expr} IS NULL THEN 'queue'
                       WHEN submitted_at >= {literal(test_start)} THEN 'test'
                       ELSE 'train' END""",
        rejected=label_expr,
    )

"""Row-level data quality checks for landed records."""

from collections.abc import Mapping

from ledgerloom import vocabulary
from ledgerloom.domains import (
    ACCOUNTS,
    CUSTOMERS,
    KYC_APPLICATIONS,
    PRODUCT_EVENTS,
    TRANSACTIONS,
    Domain,
)
from ledgerloom.functions.payload import json_value, number, text, timestamp
from ledgerloom.functions.sql import outside, is_present, case_when

# Maps each applicable domain to a SQL expression giving a record's violation flag or count.
LineCheck = Mapping[Domain, str]


def violation_counts(checks: Mapping[str, LineCheck]) -> dict[str, str]:
    """Build a per-line violation count expression for each check, null for domains the check doesn't apply to."""
    return {
        name: case_when(
            "domain",
            {
                domain.name: f"int({violation_expr})"
                for domain, violation_expr in check.items()
            },
        )
        for name, check in checks.items()
    }


def _has_value(field: str) -> str:
    return is_present(text(field))


def _is_not_blank(field: str) -> str:
    return is_present(f"trim({text(field)})")


def _field_equals(field: str, value: str) -> str:
    return f"({text(field)} <=> '{value}')"


def _is_invalid_timestamp(field: str) -> str:
    """Check whether the timestamp is missing, unparsable or later than 23:59:59 on the batch date."""
    return (
        f"(({timestamp(field)} <= timestamp(dt) + INTERVAL 86399 SECONDS) IS NOT TRUE)"
    )


def _count_invalid_timestamps(*fields: str) -> str:
    return " + ".join(
        f"int({_has_value(field)} AND {_is_invalid_timestamp(field)})"
        for field in fields
    )


_IS_INVESTMENT = _field_equals("account_type", "investment")
_UNKNOWN_CHANNEL = outside(
    f"lower(trim({text('signup_channel')}))", vocabulary.SIGNUP_CHANNELS
)
_UNKNOWN_SUB_TYPE = outside(
    text("investment_sub_type"), vocabulary.INVESTMENT_SUB_TYPES
)
_UNKNOWN_KYC_STATUS = outside(text("kyc_status"), vocabulary.KYC_STATUSES)

VALUE_CHECKS: dict[str, LineCheck] = {
    "customers_with_null_signup_channel": {
        CUSTOMERS: f"NOT {_is_not_blank('signup_channel')}"
    },
    "customers_with_invalid_signup_channel": {
        CUSTOMERS: f"{_is_not_blank('signup_channel')} AND {_UNKNOWN_CHANNEL}"
    },
    "invalid_account_type": {
        ACCOUNTS: outside(text("account_type"), vocabulary.ACCOUNT_TYPES)
    },
    "investment_accounts_without_valid_sub_type": {
        ACCOUNTS: f"{_IS_INVESTMENT} AND {_UNKNOWN_SUB_TYPE}"
    },
    "non_investment_accounts_with_investment_sub_type": {
        ACCOUNTS: f"NOT {_IS_INVESTMENT} AND {_has_value('investment_sub_type')}"
    },
    "invalid_transaction_type": {
        TRANSACTIONS: outside(text("transaction_type"), vocabulary.TRANSACTION_TYPES)
    },
    "invalid_product_event_name": {
        PRODUCT_EVENTS: outside(text("event_name"), vocabulary.EVENT_NAMES)
    },
    "invalid_product_event_properties": {
        PRODUCT_EVENTS: f"startswith({json_value('event_properties')}, '{{') IS NOT TRUE"
    },
}

_KYC_VIOLATION_CONDITIONS = {
    "null_kyc_status": f"NOT {_is_not_blank('kyc_status')}",
    "invalid_kyc_status": f"{_is_not_blank('kyc_status')} AND {_UNKNOWN_KYC_STATUS}",
    "invalid_kyc_level": outside(text("kyc_level"), vocabulary.KYC_LEVELS),
    "invalid_document_type": outside(text("document_type"), vocabulary.DOCUMENT_TYPES),
    "invalid_review_channel": outside(
        text("review_channel"), vocabulary.REVIEW_CHANNELS
    ),
    "invalid_reviewer_type": outside(text("reviewer_type"), vocabulary.REVIEWER_TYPES),
    "invalid_risk_score": f"({number('risk_score')} BETWEEN 0 AND 100) IS NOT TRUE",
    "approved_kyc_without_reviewed_at": f"{_field_equals('kyc_status', 'approved')} AND NOT {_has_value('reviewed_at')}",
    "rejected_kyc_without_reviewed_at": f"{_field_equals('kyc_status', 'rejected')} AND NOT {_has_value('reviewed_at')}",
    "rejected_kyc_without_rejection_reason": f"{_field_equals('kyc_status', 'rejected')} AND NOT {_has_value('rejection_reason')}",
    "pending_kyc_with_review_or_rejection_reason": (
        f"{_field_equals('kyc_status', 'pending')} AND ({_has_value('reviewed_at')} OR {_has_value('rejection_reason')})"
    ),
}
KYC_CHECKS: dict[str, LineCheck] = {
    name: {KYC_APPLICATIONS: condition}
    for name, condition in _KYC_VIOLATION_CONDITIONS.items()
}

TIME_CHECKS: dict[str, LineCheck] = {
    "invalid_product_event_timestamp": {
        PRODUCT_EVENTS: _is_invalid_timestamp("event_timestamp")
    },
    "timestamps_after_dt": {
        CUSTOMERS: _count_invalid_timestamps("created_at"),
        ACCOUNTS: _count_invalid_timestamps("opened_at"),
        TRANSACTIONS: _count_invalid_timestamps("transaction_timestamp"),
        PRODUCT_EVENTS: _count_invalid_timestamps("event_timestamp"),
        KYC_APPLICATIONS: _count_invalid_timestamps("submitted_at", "reviewed_at"),
    },
}

"""Accepted code values for data from the bank's source systems."""

ACCOUNT_TYPES = ("savings", "plus", "investment", "super", "salary")
INVESTMENT_SUB_TYPES = ("crypto", "etf", "cfd", "fx")
SIGNUP_CHANNELS = ("organic", "paid_search", "referral", "partner", "social")
RISK_TIERS = ("low", "medium", "high")
TRANSACTION_TYPES = ("card_payment", "bank_transfer", "withdrawal", "deposit")

# Payment processors use several status values for the same outcome.
SUCCESS_STATUSES = ("approved", "completed", "success", "succeeded")
FAILURE_STATUSES = ("failed", "declined", "error")

KYC_STATUSES = ("approved", "rejected", "pending", "manual_review", "expired")
KYC_LEVELS = ("basic", "standard", "enhanced")
DOCUMENT_TYPES = ("passport", "national_id", "driving_license", "residence_permit")
REVIEW_CHANNELS = ("automated", "manual", "hybrid")
REVIEWER_TYPES = ("system", "internal_reviewer", "vendor_reviewer")

EVENT_NAMES = (
    "app_opened",
    "signup_started",
    "signup_completed",
    "kyc_started",
    "kyc_submitted",
    "kyc_status_viewed",
    "account_created",
    "deposit_started",
    "deposit_completed",
    "transfer_started",
    "transfer_completed",
    "investment_tab_viewed",
    "crypto_buy_clicked",
    "card_screen_viewed",
)

SELECT * EXCLUDE (
    phone, customer_age, latest_kyc_application_id, latest_kyc_submitted_at, latest_kyc_reviewed_at,
    is_kyc_rejected, is_kyc_pending, is_kyc_manual_review, is_kyc_expired
)
FROM customer_profile

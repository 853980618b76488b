SELECT
    kyc_application_id, customer_id, COLUMNS('^(submitted|reviewed)_at$'), kyc_status, kyc_level, risk_score,
    time_to_review_minutes: (epoch_us(reviewed_at) - epoch_us(submitted_at)) / 60e6,
    is_approved: kyc_status = 'approved', is_rejected: kyc_status = 'rejected', is_pending: kyc_status = 'pending',
    is_manual_review: kyc_status = 'manual_review', is_expired: kyc_status = 'expired'
FROM stg_kyc_applications

SELECT
    customer_id, full_name: concat_ws(' ', first_name, last_name),
    COLUMNS('^(email|country|city|signup_channel|income_band|.*_segment|.*_status)$'), created_at, updated_at,
    is_kyc_approved: kyc_status = 'approved',
    customer_age_days: ((epoch_us(TIMESTAMPTZ '2026-04-01 00:00:00Z') - epoch_us(created_at)) // 86400000000)::INT
FROM stg_customers

SELECT
    customer_id, valid_from: updated_at, valid_to: lead(updated_at) OVER (PARTITION BY customer_id ORDER BY run),
    is_current: valid_to IS NULL, kyc_status, customer_segment, risk_segment
FROM opened_customer_versions

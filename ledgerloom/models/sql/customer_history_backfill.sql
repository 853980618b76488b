SELECT
    customer_id, valid_from: updated_at,
    valid_to: lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at), is_current: valid_to IS NULL,
    kyc_status, customer_segment, risk_segment
FROM (
    SELECT DISTINCT ON (customer_id, updated_at) *
    FROM customer_versions
    ORDER BY loaded_at DESC, dt DESC NULLS FIRST, batch_id DESC NULLS FIRST, id DESC
)

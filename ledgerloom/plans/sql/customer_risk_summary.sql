SELECT
    customer_id, current_kyc_status: now.kyc_status, current_risk_segment: now.risk_segment,
    first_seen_at: ifnull(min(past.updated_at), now.created_at),
    latest_seen_at: ifnull(max(past.updated_at), now.updated_at),
    number_of_customer_versions: count(*),
    had_manual_review: ifnull(max(past.kyc_status = 'manual_review'), now.kyc_status = 'manual_review'),
    had_rejection: ifnull(max(past.kyc_status = 'rejected'), now.kyc_status = 'rejected'),
    latest_snapshot_valid_from: max(past.updated_at)
FROM stg_customers AS now
LEFT JOIN (FROM opened_customer_versions WHERE run < 6) AS past USING (customer_id)
GROUP BY customer_id, now.kyc_status, now.risk_segment, now.created_at, now.updated_at

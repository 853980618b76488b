SELECT
    transaction_id, fact.customer_id, transaction_timestamp, amount, version_valid_from: valid_from,
    kyc_status_then: kyc_status, risk_segment_then: risk_segment, was_kyc_approved: (kyc_status = 'approved') IS TRUE
FROM stg_transactions AS fact
LEFT JOIN customer_history_backfill AS past
    ON past.customer_id = fact.customer_id
    AND valid_from <= transaction_timestamp AND transaction_timestamp < ifnull(valid_to, 'infinity')

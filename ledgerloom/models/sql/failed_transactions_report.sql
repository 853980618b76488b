SELECT
    transaction_id, transaction_ts, account_id, customer_id, transaction_type_label, transaction_status,
    failure_reason, amount, currency, merchant_id, merchant_name, merchant_category, account_type_label,
    plan_tier, country
FROM transactions_enriched
WHERE transaction_status IN ('failed', 'declined', 'error')

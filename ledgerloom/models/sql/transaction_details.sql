SELECT
    transaction_id, transaction_date, transaction_timestamp: transaction_ts, account_id, customer_id,
    COLUMNS('^transaction_(type|flow)'), amount, currency, COLUMNS('^transaction_status'),
    merchant_id, merchant_category, COLUMNS('^account_(sub_)?type|^plan_tier|^is_paid_tier'),
    COLUMNS('^(account_status|customer_status|country|batch_id|source_file_path|loaded_at)$'),
    is_successful_transaction: is_successful
FROM transactions_enriched
JOIN (SELECT transaction_id, is_successful FROM transactions_current) USING (transaction_id)

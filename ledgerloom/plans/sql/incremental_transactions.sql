SELECT
    transaction_id, account_id, customer_id, transaction_ts: transaction_timestamp,
    transaction_date: transaction_timestamp::DATE, status_updated_at, updated_at, amount, currency, transaction_type,
    transaction_status: status, payment_method, COLUMNS('^merchant_'), fee_amount, failure_reason, batch_id, loaded_at
FROM transaction_table_by_run
WHERE after_run = 3

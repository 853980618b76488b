SELECT
    transaction_id, account_id, customer_id, status, amount, currency, fee_amount, failure_reason,
    status_updated_at, updated_at, loaded_at
FROM latest_transactions

SELECT
    account_id, transaction_id,
    account.* EXCLUDE (account_id, customer_created_at, plan_tier_rank, batch_id, source_file_path, loaded_at),
    transaction_ts: transaction_timestamp, transaction_date: transaction_timestamp::DATE,
    amount, currency, transaction_type, transaction_status: status
FROM customer_accounts AS account
LEFT JOIN stg_transactions USING (account_id)

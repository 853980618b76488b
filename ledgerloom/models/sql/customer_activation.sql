SELECT
    customer_id, signup_date: created_at::DATE, signup_channel,
    has_kyc: customer_id IN (SELECT customer_id FROM customer_kyc_status),
    is_kyc_approved: customer_id IN (SELECT customer_id FROM customer_kyc_status WHERE is_kyc_approved),
    has_account: customer_id IN (SELECT customer_id FROM stg_accounts),
    has_completed_transaction: completions IS NOT NULL,
    first_transaction_at: earliest, activated_at: earliest,
    days_to_activation: ((epoch_us(earliest) - epoch_us(created_at)) // 86400000000)::INT
FROM stg_customers
LEFT JOIN (
    SELECT customer_id, completions: count(*), earliest: min(transaction_timestamp)
    FROM stg_transactions WHERE status = 'completed' GROUP BY ALL
) USING (customer_id)

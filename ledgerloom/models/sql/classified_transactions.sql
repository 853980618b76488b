SELECT
    *, transaction_date: transaction_timestamp::DATE,
    went_through: status IN ('approved', 'completed', 'success', 'succeeded'),
    fell_through: status IN ('failed', 'declined', 'error')
FROM stg_transactions

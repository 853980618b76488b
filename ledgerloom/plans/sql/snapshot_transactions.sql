SELECT
    transaction_id, valid_from: updated_at,
    valid_to: lead(updated_at) OVER (PARTITION BY transaction_id ORDER BY run), is_current: valid_to IS NULL,
    account_id, customer_id, status, amount, fee_amount, failure_reason
FROM (
    SELECT * FROM transactions_by_run WHERE run > 3
    QUALIFY updated_at > ifnull(
        max(updated_at) OVER (PARTITION BY transaction_id ORDER BY run ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW),
        '-infinity'
    )
)

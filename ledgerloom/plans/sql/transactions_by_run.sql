SELECT *
FROM (
    SELECT DISTINCT ON (run, transaction_id) *
    FROM transaction_versions
    JOIN scheduled_runs ON loaded_at <= loaded_until
    ORDER BY version_at DESC NULLS LAST, (loaded_at, dt, batch_id, id) DESC
)
SEMI JOIN accounts_by_run USING (run, account_id, customer_id)

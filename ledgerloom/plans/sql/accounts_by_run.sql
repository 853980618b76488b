SELECT *
FROM (
    SELECT DISTINCT ON (run, account_id) *
    FROM account_versions
    JOIN scheduled_runs ON loaded_at <= loaded_until
    ORDER BY (loaded_at, dt, batch_id, id) DESC
)
SEMI JOIN customers_by_run USING (run, customer_id)

SELECT * EXCLUDE (id)
FROM (SELECT DISTINCT ON (account_id) * FROM account_versions ORDER BY (loaded_at, dt, batch_id, id) DESC)
SEMI JOIN stg_customers USING (customer_id)

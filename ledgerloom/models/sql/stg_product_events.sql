SELECT * EXCLUDE (id)
FROM (SELECT DISTINCT ON (event_id) * FROM event_versions ORDER BY (loaded_at, dt, batch_id, id) DESC)
SEMI JOIN stg_customers USING (customer_id)

SELECT
    table_name, rows_deleted: count(id) FILTER (batch_id IS DISTINCT FROM '20260215_2340'),
    rows_kept: count(id) - rows_deleted, batches_left: least(rows_kept, 1)
FROM raw_table_names
LEFT JOIN raw_records USING (domain)
WHERE domain IN ('customers', 'accounts', 'transactions')
GROUP BY table_name

SELECT table_name, level: 'table', label: NULL::VARCHAR, row_count: count(id)
FROM raw_table_names LEFT JOIN raw_records USING (domain) GROUP BY ALL
UNION ALL
SELECT 'raw_' || domain, 'batch', batch_id, count(*) FROM raw_records GROUP BY ALL
UNION ALL
SELECT 'raw_' || domain, 'object', source_object_key, count(*) FROM raw_records GROUP BY ALL

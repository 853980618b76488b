WITH keys AS (
    SELECT domain, loaded_at, doc, table_rows, field_name: unnest(list_distinct(json_keys(doc)))
    FROM (SELECT *, table_rows: count(*) OVER (PARTITION BY domain) FROM raw_records)
),
fields AS (SELECT *, value: doc -> ('/' || replace(replace(field_name, '~', '~0'), '/', '~1')) FROM keys)
SELECT
    table_name: 'raw_' || domain, field_name,
    json_type: CASE ifnull(json_type(value), 'NULL')
        WHEN 'NULL' THEN 'null' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number'
    END,
    row_count: count(*), empty_count: count(*) FILTER (value::VARCHAR = '""'), row_share: count(*) / max(table_rows),
    first_loaded_at: min(loaded_at), last_loaded_at: max(loaded_at)
FROM fields
GROUP BY ALL

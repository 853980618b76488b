WITH graded AS (
    SELECT
        table_name, latest_loaded_at: max(loaded_at),
        age_seconds: (epoch_us(TIMESTAMPTZ '2026-04-01 00:00:00Z') - epoch_us(latest_loaded_at)) / 1e6,
        status: CASE
            WHEN age_seconds IS NULL OR age_seconds > if(table_name = 'raw_merchants', 86400, 1200) THEN 'error'
            WHEN age_seconds > if(table_name = 'raw_merchants', 43200, 900) THEN 'warn'
            ELSE 'pass'
        END
    FROM raw_table_names
    LEFT JOIN raw_records USING (domain)
    GROUP BY table_name
)
FROM graded
UNION ALL
SELECT 'all', max(latest_loaded_at), min(age_seconds), arg_max(status, list_position(['pass', 'warn', 'error'], status))
FROM graded

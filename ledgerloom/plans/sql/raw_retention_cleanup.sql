SELECT
    table_name, retention_days, rows_deleted: count(*) FILTER (loaded_at < cut_off),
    rows_kept: count(*) FILTER (loaded_at >= cut_off),
    oldest_kept_loaded_at: min(loaded_at) FILTER (loaded_at >= cut_off)
FROM (
    SELECT
        *,
        retention_days: CASE domain
            WHEN 'transactions' THEN 7 WHEN 'product_events' THEN 7 WHEN 'kyc_applications' THEN 14 ELSE 30
        END,
        cut_off: TIMESTAMPTZ '2026-04-01 00:00:00Z' - to_hours(24 * retention_days)
    FROM raw_table_names
)
LEFT JOIN raw_records USING (domain)
GROUP BY ALL

SELECT
    event_date: try_cast(doc ->> 'event_timestamp' AS TIMESTAMPTZ)::DATE, delivery_count: count(*),
    active_customers: count(DISTINCT doc ->> 'customer_id'), sessions: count(DISTINCT doc ->> 'session_id')
FROM raw_records
WHERE domain = 'product_events' AND event_date IS NOT NULL
GROUP BY ALL

WITH logged AS (FROM sync_log WHERE event_time >= TIMESTAMPTZ '2026-03-01 00:00:00Z')
SELECT
    section: 'status', label: sync_status, event_count: count(*),
    first_event_time: min(event_time), last_event_time: max(event_time)
FROM logged GROUP BY ALL
UNION ALL
SELECT 'event', event_name, count(*), min(event_time), max(event_time)
FROM logged WHERE sync_status = 'success' GROUP BY ALL
UNION ALL
SELECT 'window', 'success', count(*), min(event_time), max(event_time)
FROM logged WHERE sync_status = 'success'

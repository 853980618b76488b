SELECT
    *, was_retry: insert_id IN (SELECT insert_id FROM sync_log),
    place: row_number() OVER (ORDER BY event_time, insert_id)
FROM events_export
WHERE event_time >= TIMESTAMPTZ '2026-03-01 00:00:00Z'
    AND insert_id NOT IN (SELECT insert_id FROM sync_log WHERE sync_status = 'success')

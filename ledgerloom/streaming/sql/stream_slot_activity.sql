SELECT
    slot_start, event_name, dt: slot_start::DATE, batch_id: strftime(slot_start, '%Y%m%d_%H%M'), event_count: count(*)
FROM (
    SELECT DISTINCT event_id, event_name, event_timestamp, slot_start: time_bucket(INTERVAL 20 MINUTE, event_timestamp)
    FROM event_versions
    WHERE event_timestamp IS NOT NULL
)
GROUP BY ALL

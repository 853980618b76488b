SELECT
    insert_id, event_time,
    request_number: (place - 1) // 2000 + 1, ((place - 1) % 2000 + 1)::INT AS position, was_retry
FROM pending_events

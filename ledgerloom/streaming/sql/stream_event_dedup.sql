SELECT DISTINCT ON (event_id)
    event_id, customer_id, session_id, event_name, event_timestamp, feature_name, loaded_at,
    first_loaded_at: min(loaded_at) OVER (PARTITION BY event_id), delivery_count: count(*) OVER (PARTITION BY event_id)
FROM event_versions
ORDER BY (loaded_at, dt, batch_id, id) DESC

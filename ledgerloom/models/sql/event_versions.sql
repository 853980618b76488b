SELECT
    doc ->> 'event_id' AS event_id, doc ->> 'customer_id' AS customer_id,
    nullif(doc ->> 'account_id', '') AS account_id, doc ->> 'session_id' AS session_id,
    doc ->> 'event_name' AS event_name, try_cast(doc ->> 'event_timestamp' AS TIMESTAMPTZ) AS event_timestamp,
    doc ->> 'platform' AS platform, doc ->> 'device_type' AS device_type, doc ->> 'app_version' AS app_version,
    doc ->> 'screen_name' AS screen_name, doc ->> 'feature_name' AS feature_name,
    nullif((doc -> 'event_properties')::VARCHAR, 'null') AS event_properties,
    dt, batch_id, loaded_at, id
FROM raw_records
WHERE domain = 'product_events' AND event_id IS NOT NULL

SELECT DISTINCT
    insert_id: md5(concat_ws('||', event_id, exported_name, customer_id, event_timestamp, 'stg_product_events')),
    event_name: exported_name, distinct_id: customer_id, source_event_id: event_id,
    event_time: date_trunc('second', event_timestamp), sync_status: 'success', response_code: 200
FROM event_versions
JOIN exported_event_names USING (event_name)
SEMI JOIN stg_customers USING (customer_id)
WHERE event_timestamp >= TIMESTAMPTZ '2026-03-01 00:00:00Z'
    AND insert_id NOT IN (SELECT insert_id FROM sync_log WHERE sync_status = 'success')

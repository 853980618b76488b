WITH milestones AS (
    SELECT
        source_event_id: event_id, event_name: exported_name, distinct_id: customer_id,
        event_time: event_timestamp, event_source: 'stg_product_events',
        platform, feature_name, session_id, account_id, raw_event_name: staged.event_name,
        channel: event_properties ->> '$.channel', account_type: event_properties ->> '$.account_type',
        product_area: event_properties ->> '$.product_area', country: event_properties ->> '$.country'
    FROM stg_product_events AS staged
    JOIN exported_event_names USING (event_name)
    UNION ALL BY NAME
    SELECT
        source_event_id: kyc_application_id, distinct_id: customer_id, event_source: 'stg_kyc_applications',
        event_name: unnest(['KYC Submitted', MAP {'approved': 'KYC Approved', 'rejected': 'KYC Rejected'}[kyc_status]]),
        event_time: unnest([submitted_at, reviewed_at]),
        kyc_status, kyc_level, country, channel: review_channel, product_area: 'kyc'
    FROM stg_kyc_applications
)
SELECT
    insert_id:
        md5(array_to_string([source_event_id, event_name, distinct_id, event_time::VARCHAR, event_source], '||')),
    source_event_id, event_name, distinct_id, event_time, event_source,
    event_properties: to_json(map_from_entries(list_filter(map_entries(MAP {
        'account_id': account_id, 'account_type': account_type, 'channel': channel, 'country': country,
        'event_source': event_source, 'feature_name': feature_name, 'kyc_level': kyc_level,
        'kyc_status': kyc_status, 'platform': platform, 'product_area': product_area,
        'raw_event_name': raw_event_name, 'session_id': session_id
    }), lambda entry: entry.value IS NOT NULL)))::VARCHAR
FROM milestones
WHERE event_name IS NOT NULL AND event_time IS NOT NULL

SELECT
    insert_id, event_name, event_time,
    payload: json_object('event', event_name, 'properties', to_json(map_from_entries(list_sort(map_entries(
        json_merge_patch(event_properties, json_object(
            'time', epoch(date_trunc('second', event_time))::BIGINT,
            'distinct_id', distinct_id, '$insert_id', insert_id,
            'source_event_id', source_event_id, 'event_source', event_source, 'pipeline_source', 'warehouse'
        ))::MAP(VARCHAR, JSON)
    )))))::VARCHAR
FROM pending_events

SELECT insert_id, event_properties, property_count: len(json_keys(event_properties))::INT FROM events_export

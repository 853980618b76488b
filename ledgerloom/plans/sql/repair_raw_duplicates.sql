SELECT
    table_name: 'raw_' || domain, id, source_object_key, raw_record_hash,
    kept_id: first(id) OVER (PARTITION BY domain, source_object_key, raw_record_hash ORDER BY loaded_at, id)
FROM raw_records
QUALIFY id <> kept_id

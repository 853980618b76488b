SELECT table_name: 'raw_' || domain, source_object_key, raw_record_hash, duplicate_count: count(*)
FROM raw_records
GROUP BY ALL
HAVING duplicate_count > 1

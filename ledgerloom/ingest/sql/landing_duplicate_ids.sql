SELECT
    object_key, business_id, line_count: count(*), distinct_records: count(DISTINCT raw_record_hash),
    first_line_id: min(line_id), is_conflict: distinct_records > 1
FROM canonical_lines
WHERE verdict = 'ok'
GROUP BY object_key, business_id
HAVING line_count > 1

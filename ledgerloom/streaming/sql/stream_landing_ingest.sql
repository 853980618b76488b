SELECT
    object_key, rows_appended: count(DISTINCT raw_record_hash) FILTER (is_loadable AND NOT is_stored),
    rows_skipped: count(*) FILTER (is_loadable) - rows_appended,
    lines_quarantined: count(*) FILTER (NOT is_loadable AND verdict <> 'blank'),
    blank_lines: count(*) FILTER (verdict = 'blank')
FROM (
    SELECT
        *, is_loadable: verdict = 'ok' AND line_id NOT IN (SELECT line_id FROM landing_rule_violations),
        is_stored: EXISTS (
            FROM raw_records
            WHERE domain = line.domain AND source_object_key = object_key AND raw_record_hash = line.raw_record_hash
        )
    FROM canonical_lines AS line
)
GROUP BY object_key

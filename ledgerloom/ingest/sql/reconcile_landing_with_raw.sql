WITH landed AS (
    SELECT
        object_key, hashes: list_distinct(list(raw_record_hash)),
        unreadable_lines: count(*) FILTER (doc IS NULL AND NOT is_blank)
    FROM canonical_lines
    GROUP BY ALL
),
kept AS (SELECT object_key: source_object_key, hashes: list_distinct(list(raw_record_hash)) FROM raw_records GROUP BY ALL),
counted AS (
    SELECT
        object_key, is_gone: landed.object_key IS NULL,
        landed_records: ifnull(len(landed.hashes), 0), stored_records: ifnull(len(kept.hashes), 0),
        common: ifnull(len(list_intersect(landed.hashes, kept.hashes)), 0), unreadable_lines: ifnull(unreadable_lines, 0)
    FROM landed FULL JOIN kept USING (object_key)
)
SELECT
    object_key,
    state: CASE
        WHEN is_gone THEN 'gone' WHEN stored_records = 0 THEN 'unloaded' WHEN stored_records > common THEN 'changed'
        WHEN landed_records > common THEN 'partial' ELSE 'complete'
    END,
    landed_records, stored_records, missing_records: landed_records - common, extra_records: stored_records - common,
    unreadable_lines
FROM counted

-- Writes out every node of a record's JSON tree, in the order of the paths that lead to them.
-- DuckDB respells exponents and trailing zeros, so this holds only for records without them.
WITH RECURSIVE nodes AS (
    SELECT line_id, path: []::VARCHAR[], opening: '', value: doc FROM parsed_lines WHERE doc IS NOT NULL
    UNION ALL
    SELECT
        line_id,
        list_append(path, if(in_object, name, lpad(name, 9, '0'))),
        if(place > 1, ',', '') || if(in_object, to_json(name)::VARCHAR || ':', ''),
        value -> ('/' || replace(replace(name, '~', '~0'), '/', '~1'))
    FROM (
        SELECT *, name: unnest(names), place: generate_subscripts(names, 1)
        FROM (
            SELECT
                *, in_object: json_type(value) = 'OBJECT',
                names: if(in_object, list_sort(json_keys(value)), range(json_array_length(value)::INT)::VARCHAR[])
            FROM nodes
        )
    )
),
tokens AS (
    SELECT
        line_id, path,
        token: opening || CASE json_type(value)
            WHEN 'OBJECT' THEN '{' WHEN 'ARRAY' THEN '[' ELSE ifnull(value::VARCHAR, 'null')
        END
    FROM nodes
    UNION ALL
    SELECT line_id, list_append(path, chr(1114111)), if(json_type(value) = 'OBJECT', '}', ']')
    FROM nodes
    WHERE json_type(value) IN ('OBJECT', 'ARRAY')
)
SELECT *, raw_record_hash: sha256(payload)
FROM parsed_lines
LEFT JOIN (SELECT line_id, payload: string_agg(token, '' ORDER BY path) FROM tokens GROUP BY ALL) USING (line_id)

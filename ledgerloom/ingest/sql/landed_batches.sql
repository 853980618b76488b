SELECT dt, batch_id, missing_files: 5 - count(DISTINCT domain) FILTER (domain <> 'merchants')
FROM parsed_lines
WHERE domain IS NOT NULL
GROUP BY ALL

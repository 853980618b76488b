-- The incremental table as each run leaves it. run is the run that wrote the row.
WITH after_first AS (
    FROM transactions_by_run WHERE run = 1
),
after_second AS (
    SELECT DISTINCT ON (transaction_id) *
    FROM (
        FROM after_first
        UNION ALL
        FROM transactions_by_run
        WHERE run = 2 AND loaded_at >= (SELECT ifnull(max(loaded_at), '-infinity') FROM after_first)
    )
    ORDER BY run DESC
),
after_third AS (
    SELECT DISTINCT ON (transaction_id) *
    FROM (
        FROM after_second
        UNION ALL
        FROM transactions_by_run
        WHERE run = 3 AND loaded_at >= (SELECT ifnull(max(loaded_at), '-infinity') FROM after_second)
    )
    ORDER BY run DESC
)
SELECT after_run: 1, * FROM after_first
UNION ALL SELECT 2, * FROM after_second
UNION ALL SELECT 3, * FROM after_third

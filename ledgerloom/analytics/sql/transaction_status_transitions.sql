WITH versions AS (
    SELECT DISTINCT ON (transaction_id, version_at) transaction_id, version_at, status
    FROM transaction_versions
    WHERE version_at IS NOT NULL AND status IS NOT NULL
    ORDER BY (loaded_at, dt, batch_id, id) DESC
),
changes AS (
    FROM versions QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY transaction_id ORDER BY version_at)
),
moves AS (
    SELECT
        transaction_id, from_status: status, to_status: lead(status) OVER timeline,
        micros: epoch_us(lead(version_at) OVER timeline) - epoch_us(version_at)
    FROM changes
    WINDOW timeline AS (PARTITION BY transaction_id ORDER BY version_at)
)
SELECT
    from_status, to_status, transition_count: count(*), transaction_count: count(DISTINCT transaction_id),
    mean_seconds: avg(micros) / 1e6, max_seconds: max(micros) / 1e6
FROM moves
WHERE to_status IS NOT NULL
GROUP BY ALL

WITH activated AS (
    SELECT distinct_id, reached_at: min(event_time)
    FROM events_export WHERE event_name = 'Account Activated' GROUP BY ALL
),
used AS (
    SELECT distinct_id, began_at: activated.reached_at, reached_at: min(event_time)
    FROM events_export JOIN activated USING (distinct_id)
    WHERE event_name = 'Feature Used' AND event_time >= activated.reached_at
    GROUP BY ALL
),
completed AS (
    SELECT distinct_id, began_at: used.reached_at, reached_at: min(event_time)
    FROM events_export JOIN used USING (distinct_id)
    WHERE event_name = 'Transaction Completed' AND event_time >= used.reached_at
    GROUP BY ALL
),
steps (step_number, event_name, customers, micros) AS (
    SELECT 1, 'Account Activated', count(*), NULL FROM activated
    UNION ALL SELECT 2, 'Feature Used', count(*), avg(epoch_us(reached_at) - epoch_us(began_at)) FROM used
    UNION ALL SELECT 3, 'Transaction Completed', count(*), avg(epoch_us(reached_at) - epoch_us(began_at)) FROM completed
)
SELECT
    step_number, event_name, customers,
    conversion_from_previous: customers / nullif(lag(customers) OVER (ORDER BY step_number), 0),
    conversion_from_first: customers / nullif(first_value(customers) OVER (ORDER BY step_number), 0),
    mean_seconds_from_previous: micros / 1e6
FROM steps

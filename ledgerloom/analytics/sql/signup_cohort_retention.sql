SELECT
    cohort_week, week_number: ((event_timestamp::DATE - cohort_week) // 7)::INT, cohort_size,
    active_customers: count(DISTINCT customer_id), retention_rate: active_customers / cohort_size
FROM (
    SELECT
        customer_id, cohort_week: date_trunc('week', created_at)::DATE,
        cohort_size: count(*) OVER (PARTITION BY cohort_week)
    FROM stg_customers
)
JOIN stg_product_events USING (customer_id)
WHERE event_timestamp::DATE >= cohort_week
GROUP BY cohort_week, week_number, cohort_size

SELECT
    entity, business_date: happened_at::DATE, record_count: count(*), early_count: count(*) FILTER (delay < 0),
    over_hour_count: count(*) FILTER (delay > 3600), over_day_count: count(*) FILTER (delay > 86400),
    median_delay_seconds: median(delay), max_delay_seconds: max(delay)
FROM (
    SELECT DISTINCT ON (entity, entity_id) *, delay: (epoch_us(loaded_at) - epoch_us(happened_at)) / 1e6
    FROM business_times
    ORDER BY loaded_at, id
)
WHERE entity_id IS NOT NULL AND happened_at IS NOT NULL
GROUP BY ALL

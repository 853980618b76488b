SELECT
    entity, batch_id, row_count: count(*), first_at: min(happened_at), last_at: max(happened_at),
    is_recent: row_number() OVER (PARTITION BY entity ORDER BY batch_id DESC) <= 25
FROM business_times
GROUP BY entity, batch_id

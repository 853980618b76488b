SELECT DISTINCT ON (run, customer_id) *
FROM customer_versions
JOIN scheduled_runs ON loaded_at <= loaded_until
ORDER BY version_at DESC NULLS LAST, loaded_at DESC, dt DESC NULLS FIRST, batch_id DESC NULLS FIRST, id DESC

SELECT DISTINCT ON (customer_id) * EXCLUDE (version_at, id)
FROM customer_versions
ORDER BY version_at DESC NULLS LAST, loaded_at DESC, dt DESC NULLS FIRST, batch_id DESC NULLS FIRST, id DESC

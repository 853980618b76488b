SELECT DISTINCT ON (transaction_id) * EXCLUDE (version_at, id)
FROM transaction_versions
ORDER BY version_at DESC NULLS LAST, (loaded_at, dt, batch_id, id) DESC

SELECT DISTINCT ON (merchant_id) * EXCLUDE (id)
FROM (
    SELECT
        ifnull(merchant_id, doc ->> 'merchant_id') AS merchant_id, raw_merchant_id,
        nullif(doc ->> 'merchant_name', '') AS merchant_name,
        nullif(lower(doc ->> 'merchant_category'), '') AS merchant_category,
        nullif(upper(doc ->> 'merchant_country'), '') AS merchant_country,
        nullif(doc ->> 'merchant_city', '') AS merchant_city,
        nullif(lower(doc ->> 'risk_tier'), '') AS risk_tier,
        MAP {'true': true, 'false': false}[lower(doc ->> 'is_high_risk')] AS is_high_risk,
        try_cast(doc ->> 'onboarded_at' AS TIMESTAMPTZ) AS onboarded_at,
        try_cast(doc ->> 'updated_at' AS TIMESTAMPTZ) AS updated_at,
        source_file_path, dt, batch_id, loaded_at, id
    FROM raw_records
    WHERE domain = 'merchants'
)
WHERE merchant_id IS NOT NULL
ORDER BY (loaded_at, dt, batch_id, id) DESC

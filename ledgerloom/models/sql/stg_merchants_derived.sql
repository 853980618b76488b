SELECT DISTINCT ON (named)
    named AS merchant_id, concat('raw_mer_', md5(named)) AS raw_merchant_id,
    concat('Unknown Merchant ', named) AS merchant_name,
    ifnull(nullif(lower(doc ->> 'merchant_category'), ''), 'unknown') AS merchant_category,
    NULL::VARCHAR AS merchant_country, NULL::VARCHAR AS merchant_city, 'low' AS risk_tier, false AS is_high_risk,
    try_cast(doc ->> 'transaction_timestamp' AS TIMESTAMPTZ) AS onboarded_at, onboarded_at AS updated_at,
    nullif(source_object_key, '') AS source_file_path, dt, batch_id, loaded_at
FROM (SELECT *, doc ->> 'merchant_id' AS named FROM raw_records WHERE domain = 'transactions')
WHERE named <> ''
ORDER BY (loaded_at, dt, batch_id, id) DESC

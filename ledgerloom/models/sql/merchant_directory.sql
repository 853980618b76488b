SELECT * EXCLUDE (raw_merchant_id, source_file_path, dt)
    RENAME (risk_tier AS merchant_risk_tier, is_high_risk AS is_high_risk_merchant)
FROM stg_merchants

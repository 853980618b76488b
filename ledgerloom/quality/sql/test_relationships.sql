WITH declared (model, column_names) AS (
    VALUES
        ('stg_customers', ['signup_channel', 'kyc_status']),
        ('stg_accounts', ['account_type', 'account_sub_type', 'plan_tier', 'customer_id']),
        ('stg_transactions', ['transaction_type', 'status', 'customer_id', 'account_id']),
        ('stg_product_events', ['customer_id']), ('stg_kyc_applications', ['kyc_status', 'customer_id']),
        ('transactions_enriched', ['merchant_id'])
),
parents (column_name, value) AS (
    SELECT if(code_set = 'transaction_status', 'status', code_set), code_value FROM reference_codes
    UNION ALL SELECT 'customer_id', customer_id FROM stg_customers
    UNION ALL SELECT 'account_id', account_id FROM stg_accounts
    UNION ALL SELECT 'merchant_id', merchant_id FROM stg_merchants
),
strays AS (
    FROM (SELECT model, column_name, value: boxed[1] FROM tested_values) ANTI JOIN parents USING (column_name, value)
)
SELECT model, column_name, failures: count(value), distinct_values: count(DISTINCT value), passed: failures = 0
FROM (SELECT model, column_name: unnest(column_names) FROM declared)
LEFT JOIN strays USING (model, column_name)
GROUP BY model, column_name

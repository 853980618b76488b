WITH keys (model, column_name) AS (
    VALUES
        ('stg_customers', 'customer_id'), ('stg_accounts', 'account_id'), ('stg_merchants', 'merchant_id'),
        ('stg_transactions', 'transaction_id'), ('stg_product_events', 'event_id'),
        ('stg_kyc_applications', 'kyc_application_id'), ('merchant_performance', 'merchant_id'),
        ('events_export', 'insert_id')
),
required (model, column_names) AS (
    VALUES
        ('raw_customers', ['dt', 'batch_id']),
        ('stg_accounts', ['customer_id', 'account_type', 'account_sub_type', 'plan_tier']),
        ('stg_merchants', ['merchant_name', 'merchant_category', 'risk_tier', 'is_high_risk']),
        ('stg_transactions', ['account_id', 'customer_id']), ('daily_finance_kpis', ['transaction_date', 'currency']),
        ('daily_active_users', ['activity_date']), ('daily_product_activity', ['event_date']),
        ('signup_funnel', ['signup_date']), ('kyc_risk', ['submitted_date'])
),
declared AS (
    SELECT *, test_name: unnest(['not_null', 'unique']) FROM keys
    UNION ALL
    SELECT model, unnest(column_names), 'not_null' FROM required
)
SELECT
    model, column_name, test_name,
    failures: if(
        test_name = 'unique', count(value) FILTER (held > 1), ifnull(sum(held) FILTER (value IS NULL), 0)
    )::BIGINT,
    passed: failures = 0
FROM declared
LEFT JOIN (SELECT model, column_name, value: boxed[1], held: count(*) FROM tested_values GROUP BY ALL)
    USING (model, column_name)
GROUP BY model, column_name, test_name

-- The tested columns of each model, one row per value.
UNPIVOT (
    SELECT model: 'raw_customers', dt: [dt::VARCHAR], batch_id: [batch_id] FROM raw_customers
    UNION ALL BY NAME
    SELECT model: 'stg_customers', [COLUMNS('^(customer_id|signup_channel|kyc_status)$')] AS '\1' FROM stg_customers
    UNION ALL BY NAME
    SELECT model: 'stg_accounts', [COLUMNS('^(account_id|customer_id|.*_type|plan_tier)$')] AS '\1' FROM stg_accounts
    UNION ALL BY NAME
    SELECT model: 'stg_merchants', [COLUMNS('^(merchant_.*|.*risk.*)$')::VARCHAR] AS '\1' FROM stg_merchants
    UNION ALL BY NAME
    SELECT model: 'stg_transactions', [COLUMNS('^(.*_id|transaction_type|status)$')] AS '\1' FROM stg_transactions
    UNION ALL BY NAME
    SELECT model: 'stg_product_events', [COLUMNS('^(event_id|customer_id|event_name)$')] AS '\1' FROM stg_product_events
    UNION ALL BY NAME
    SELECT model: 'stg_kyc_applications', [COLUMNS('^(kyc_.*|customer_id)$')] AS '\1' FROM stg_kyc_applications
    UNION ALL BY NAME
    SELECT model: 'transactions_enriched', merchant_id: [merchant_id] FROM transactions_enriched
    UNION ALL BY NAME
    SELECT model: 'merchant_performance', merchant_id: [merchant_id] FROM merchant_performance
    UNION ALL BY NAME
    SELECT model: 'events_export', insert_id: [insert_id] FROM events_export
    UNION ALL BY NAME
    SELECT model: 'daily_finance_kpis', [COLUMNS('^(.*_date|currency)$')::VARCHAR] AS '\1' FROM daily_finance_kpis
    UNION ALL BY NAME
    SELECT model: 'daily_active_users', activity_date: [activity_date::VARCHAR] FROM daily_active_users
    UNION ALL BY NAME
    SELECT model: 'daily_product_activity', event_date: [event_date::VARCHAR] FROM daily_product_activity
    UNION ALL BY NAME
    SELECT model: 'signup_funnel', signup_date: [signup_date::VARCHAR] FROM signup_funnel
    UNION ALL BY NAME
    SELECT model: 'kyc_risk', submitted_date: [submitted_date::VARCHAR] FROM kyc_risk
) ON COLUMNS(* EXCLUDE (model)) INTO NAME column_name VALUE boxed

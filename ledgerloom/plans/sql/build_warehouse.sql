SELECT model, layer, kind: if(layer = 'mart', 'view', 'table'), row_count
FROM (
    SELECT 'stg_customers', 'staging', count(*) FROM stg_customers
    UNION ALL SELECT 'stg_accounts', 'staging', count(*) FROM stg_accounts
    UNION ALL SELECT 'stg_merchants', 'staging', count(*) FROM stg_merchants
    UNION ALL SELECT 'stg_transactions', 'staging', count(*) FROM stg_transactions
    UNION ALL SELECT 'stg_product_events', 'staging', count(*) FROM stg_product_events
    UNION ALL SELECT 'stg_kyc_applications', 'staging', count(*) FROM stg_kyc_applications
    UNION ALL SELECT 'customer_kyc_status', 'intermediate', count(*) FROM customer_kyc_status
    UNION ALL SELECT 'customer_profile', 'intermediate', count(*) FROM customer_profile
    UNION ALL SELECT 'account_enriched', 'intermediate', count(*) FROM account_enriched
    UNION ALL SELECT 'transactions_enriched', 'intermediate', count(*) FROM transactions_enriched
    UNION ALL SELECT 'daily_finance_kpis', 'intermediate', count(*) FROM daily_finance_kpis
    UNION ALL SELECT 'daily_user_activity', 'intermediate', count(*) FROM daily_user_activity
    UNION ALL SELECT 'kyc_funnel', 'intermediate', count(*) FROM kyc_funnel
    UNION ALL SELECT 'snapshot_customers', 'history', count(*) FROM stg_customers
    UNION ALL SELECT 'snapshot_transactions', 'history', count(*) FROM stg_transactions
    UNION ALL SELECT 'dim_customer_current', 'mart', count(*) FROM dim_customer_current
    UNION ALL SELECT 'customer_account_summary', 'mart', count(*) FROM customer_account_summary
    UNION ALL SELECT 'transactions_current', 'mart', count(*) FROM transactions_current
    UNION ALL SELECT 'daily_finance_metrics', 'mart', count(*) FROM daily_finance_metrics
    UNION ALL SELECT 'daily_transaction_metrics', 'mart', count(*) FROM daily_transaction_metrics
    UNION ALL SELECT 'merchant_performance', 'mart', count(*) FROM merchant_performance
    UNION ALL SELECT 'customer_activation', 'mart', count(*) FROM customer_activation
    UNION ALL SELECT 'signup_funnel', 'mart', count(*) FROM signup_funnel
    UNION ALL SELECT 'daily_active_users', 'mart', count(*) FROM daily_active_users
    UNION ALL SELECT 'daily_product_activity', 'mart', count(*) FROM daily_product_activity
    UNION ALL SELECT 'kyc_risk', 'mart', count(*) FROM kyc_risk
    UNION ALL SELECT 'customer_risk_summary', 'mart', count(*) FROM stg_customers
    UNION ALL SELECT 'events_export', 'mart', count(*) FROM events_export
) AS built (model, layer, row_count)

SELECT
    transaction_id,
    drift: CASE
        WHEN kept.loaded_at IS NULL THEN 'missing'
        WHEN fresh.loaded_at IS NULL THEN 'extra'
        WHEN (kept.transaction_status, kept.amount, kept.loaded_at)
            IS DISTINCT FROM (fresh.transaction_status, fresh.amount, fresh.loaded_at) THEN 'stale_transaction'
        WHEN [
            kept.merchant_name, kept.merchant_risk_tier, kept.account_type, kept.plan_tier, kept.account_status,
            kept.customer_status, kept.country
        ] IS DISTINCT FROM [
            fresh.merchant_name, fresh.merchant_risk_tier, fresh.account_type, fresh.plan_tier, fresh.account_status,
            fresh.customer_status, fresh.country
        ] THEN 'stale_attributes'
    END,
    incremental_status: kept.transaction_status, refreshed_status: fresh.transaction_status
FROM incremental_transactions_enriched AS kept
FULL JOIN transactions_enriched AS fresh USING (transaction_id)
WHERE drift IS NOT NULL

-- The six raw tables as one, with the payload as doc if it is a JSON object.
SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload::JSON END AS doc
FROM (
    SELECT 'customers' AS domain, * FROM raw_customers
    UNION ALL BY NAME SELECT 'accounts' AS domain, * FROM raw_accounts
    UNION ALL BY NAME SELECT 'merchants' AS domain, * FROM raw_merchants
    UNION ALL BY NAME SELECT 'transactions' AS domain, * FROM raw_transactions
    UNION ALL BY NAME SELECT 'product_events' AS domain, * FROM raw_product_events
    UNION ALL BY NAME SELECT 'kyc_applications' AS domain, * FROM raw_kyc_applications
)

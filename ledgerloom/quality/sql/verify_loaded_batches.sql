SELECT
    batch_id,
    verdict: CASE 0
        WHEN customer_rows THEN 'no_customers' WHEN account_rows THEN 'no_accounts'
        WHEN transaction_rows THEN 'no_transactions' WHEN broken THEN 'passed' ELSE 'broken_references'
    END,
    broken_references: broken
FROM (
    SELECT *, broken: accounts_without_customer + transactions_without_account + transaction_customer_mismatch
    FROM batch_integrity_report
)
WHERE customer_rows + account_rows + transaction_rows > 0

WITH landed_owners AS (
    SELECT DISTINCT ON (business_id) account_id: business_id, owner: doc ->> 'customer_id'
    FROM parsed_lines
    WHERE verdict = 'ok' AND domain = 'accounts'
    ORDER BY batch_id DESC, line_id DESC
),
loaded_owners AS (
    SELECT DISTINCT ON (account_id) account_id, owner: customer_id
    FROM account_versions
    ANTI JOIN landed_owners USING (account_id)
    ORDER BY (loaded_at, dt, batch_id, id) DESC
)
SELECT
    line_id, transaction_id, payment.account_id, customer_id, expected_customer_id: owner,
    problem: CASE
        WHEN payment.account_id IS NULL THEN 'null_account_id' WHEN customer_id IS NULL THEN 'null_customer_id'
        WHEN account.account_id IS NULL THEN 'unknown_account'
        WHEN owner IS DISTINCT FROM customer_id THEN 'customer_mismatch'
    END
FROM (
    SELECT line_id, transaction_id: business_id, account_id: doc ->> 'account_id', customer_id: doc ->> 'customer_id'
    FROM parsed_lines
    WHERE verdict = 'ok' AND domain = 'transactions'
) AS payment
LEFT JOIN (FROM landed_owners UNION ALL FROM loaded_owners) AS account ON account.account_id = payment.account_id
WHERE problem IS NOT NULL

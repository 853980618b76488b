WITH first_taken AS (
    FROM transaction_table_by_run WHERE after_run = 1
),
second_taken AS (
    FROM first_taken
    UNION ALL
    FROM transaction_table_by_run
    WHERE after_run = 2 AND loaded_at >= (SELECT ifnull(max(loaded_at), '-infinity') FROM first_taken)
),
all_taken AS (
    FROM second_taken
    UNION ALL
    FROM transaction_table_by_run
    WHERE after_run = 3 AND loaded_at >= (SELECT ifnull(max(loaded_at), '-infinity') FROM second_taken)
),
merchants AS (
    SELECT
        run, named: ifnull(merchant_id, doc ->> 'merchant_id'),
        sent: arg_max_null(doc, (loaded_at, dt, batch_id, id))
    FROM raw_records
    JOIN scheduled_runs ON loaded_at <= loaded_until
    WHERE domain = 'merchants'
    GROUP BY ALL
)
SELECT DISTINCT ON (transaction_id)
    transaction_id, fact.account_id, fact.customer_id, transaction_date: transaction_timestamp::DATE, amount,
    fact.currency, transaction_status: status, transaction_flow: kind.code_group,
    is_successful_status: outcome.is_success, merchant_id, merchant_name: nullif(sent ->> 'merchant_name', ''),
    merchant_risk_tier: nullif(lower(sent ->> 'risk_tier'), ''), account_type, plan_tier, account_status,
    customer_status: kyc_status, country, fact.loaded_at
FROM all_taken AS fact
LEFT JOIN accounts_by_run AS account ON account.run = after_run AND account.account_id = fact.account_id
LEFT JOIN customers_by_run AS holder ON holder.run = after_run AND holder.customer_id = fact.customer_id
LEFT JOIN merchants ON merchants.run = after_run AND named = merchant_id
LEFT JOIN reference_codes AS kind ON kind.code_set = 'transaction_type' AND kind.code_value = transaction_type
LEFT JOIN reference_codes AS outcome ON outcome.code_set = 'transaction_status' AND outcome.code_value = status
ORDER BY after_run DESC

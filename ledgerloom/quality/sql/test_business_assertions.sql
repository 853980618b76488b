SELECT assertion: 'sub_type_matches_type', entity_id: account_id, found_value: account_sub_type
FROM labelled_accounts WHERE account_sub_type_label IS NULL
UNION ALL
SELECT 'sub_type_not_null', account_id, NULL FROM stg_accounts WHERE account_sub_type IS NULL
UNION ALL
SELECT 'sub_type_from_payload', account_id, NULL
FROM stg_accounts
JOIN (
    SELECT account_id: doc ->> 'account_id', sent: arg_max(doc, (loaded_at, dt, batch_id, id))
    FROM raw_records WHERE domain = 'accounts' GROUP BY ALL
) USING (account_id)
WHERE account_sub_type IS NULL AND (
    (sent ->> 'account_sub_type') <> '' OR account_type = 'investment' AND (sent ->> 'investment_sub_type') <> ''
)
UNION ALL
SELECT 'plan_tier_known', account_id, plan_tier
FROM labelled_accounts WHERE plan_tier IS NOT NULL AND plan_tier_label IS NULL
UNION ALL
SELECT 'plan_tier_not_null', account_id, NULL FROM stg_accounts WHERE plan_tier IS NULL
UNION ALL
SELECT 'amount_non_negative', transaction_id, amount::VARCHAR FROM stg_transactions WHERE amount < 0

SELECT
    doc ->> 'account_id' AS account_id, doc ->> 'customer_id' AS customer_id,
    nullif(lower(doc ->> 'account_type'), '') AS account_type,
    ifnull(
        nullif(lower(doc ->> 'account_sub_type'), ''),
        MAP {
            'investment': nullif(lower(doc ->> 'investment_sub_type'), ''), 'plus': 'standard_checking',
            'savings': 'instant_access', 'super': 'retirement_super', 'salary': 'salary_account'
        }[account_type]
    ) AS account_sub_type,
    ifnull(nullif(lower(doc ->> 'plan_tier'), ''), if(account_type = 'plus', 'plus', 'free')) AS plan_tier,
    nullif(upper(doc ->> 'currency'), '') AS currency,
    nullif(lower(doc ->> 'account_status'), '') AS account_status,
    try_cast(doc ->> 'opened_at' AS TIMESTAMPTZ) AS opened_at,
    try_cast(doc ->> 'closed_at' AS TIMESTAMPTZ) AS closed_at,
    try_cast(doc ->> 'initial_balance' AS DECIMAL(18, 2)) AS initial_balance,
    try_cast(doc ->> 'current_balance' AS DECIMAL(18, 2)) AS current_balance,
    nullif(source_object_key, '') AS source_file_path, dt, batch_id, loaded_at, id
FROM raw_records
WHERE domain = 'accounts' AND account_id IS NOT NULL

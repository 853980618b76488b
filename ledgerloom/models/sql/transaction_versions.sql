SELECT
    doc ->> 'transaction_id' AS transaction_id, doc ->> 'account_id' AS account_id,
    doc ->> 'customer_id' AS customer_id,
    nullif(lower(doc ->> 'transaction_type'), '') AS transaction_type,
    try_cast(doc ->> 'transaction_timestamp' AS TIMESTAMPTZ) AS transaction_timestamp,
    try_cast(doc ->> 'status_updated_at' AS TIMESTAMPTZ) AS status_updated_at,
    ifnull(try_cast(ifnull(doc ->> 'updated_at', doc ->> 'status_updated_at') AS TIMESTAMPTZ), loaded_at)
        AS updated_at,
    try_cast(doc ->> 'amount' AS DECIMAL(18, 2)) AS amount,
    nullif(upper(doc ->> 'currency'), '') AS currency,
    nullif(doc ->> 'merchant_id', '') AS merchant_id,
    nullif(lower(doc ->> 'merchant_category'), '') AS merchant_category,
    nullif(lower(doc ->> 'status'), '') AS status,
    nullif(doc ->> 'payment_method', '') AS payment_method,
    try_cast(doc ->> 'fee_amount' AS DECIMAL(18, 2)) AS fee_amount,
    nullif(doc ->> 'failure_reason', '') AS failure_reason,
    try_cast(ifnull(doc ->> 'status_updated_at', doc ->> 'updated_at') AS TIMESTAMPTZ) AS version_at,
    dt, batch_id, loaded_at, id
FROM raw_records
WHERE domain = 'transactions' AND transaction_id IS NOT NULL

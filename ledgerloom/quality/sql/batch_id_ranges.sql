SELECT
    entity: domain, batch_id, rows_loaded: count(*),
    min_number: min(try_cast(label[2:] AS BIGINT)), max_number: max(try_cast(label[2:] AS BIGINT)),
    min_id: min(label), max_id: max(label),
    is_recent: row_number() OVER (PARTITION BY domain ORDER BY batch_id DESC NULLS FIRST) <= 25
FROM (
    SELECT domain, batch_id, label: CASE domain
        WHEN 'customers' THEN regexp_extract(doc ->> 'customer_id', '^C\d{5,18}$')
        WHEN 'accounts' THEN regexp_extract(doc ->> 'account_id', '^A\d{6,18}$')
        WHEN 'merchants' THEN regexp_extract(ifnull(merchant_id, doc ->> 'merchant_id'), '^M\d{6,18}$')
    END
    FROM raw_records
)
WHERE label <> ''
GROUP BY domain, batch_id

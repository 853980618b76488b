SELECT entity: domain, max_number: ifnull(max(try_cast(CASE domain
    WHEN 'customers' THEN regexp_extract(ifnull(customer_id, doc ->> 'customer_id'), '^C(\d{5,18})$', 1)
    WHEN 'accounts' THEN regexp_extract(doc ->> 'account_id', '^A(\d{6,18})$', 1)
    WHEN 'merchants' THEN regexp_extract(ifnull(merchant_id, doc ->> 'merchant_id'), '^M(\d{6,18})$', 1)
END AS BIGINT)), if(domain = 'accounts', 900000, 0))
FROM raw_table_names
LEFT JOIN raw_records USING (domain)
WHERE domain IN ('customers', 'accounts', 'merchants')
GROUP BY domain

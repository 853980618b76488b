WITH keyed AS (
    SELECT
        *, parts: string_split(object_key, '/'),
        id_field: MAP {
            'customers': 'customer_id', 'accounts': 'account_id', 'merchants': 'merchant_id',
            'transactions': 'transaction_id', 'product_events': 'event_id', 'kyc_applications': 'kyc_application_id'
        }[parts[1]],
        has_valid_key: id_field IS NOT NULL AND try_cast(parts[2][4:] AS DATE) IS NOT NULL
            AND regexp_full_match(object_key, '\w+/dt=\d{4}-\d\d-\d\d/batch_id=\d{8}_\d{4}/\w+\.jsonl')
            AND parts[4] = parts[1] || '.jsonl',
        doc: CASE WHEN json_valid(line_text) AND regexp_matches(line_text, '^\s*\{') THEN line_text::JSON END,
        is_blank: regexp_full_match(line_text, '[ \t\r\n]*')
    FROM landing_lines
)
SELECT
    line_id, object_key, line_number: row_number() OVER (PARTITION BY object_key ORDER BY line_id),
    domain: if(has_valid_key, parts[1], NULL),
    dt: if(has_valid_key, try_cast(parts[2][4:] AS DATE), NULL),
    batch_id: if(has_valid_key, parts[3][10:], NULL),
    verdict: CASE
        WHEN domain IS NULL THEN 'bad_key' WHEN is_blank THEN 'blank' WHEN doc IS NULL THEN 'bad_json'
        WHEN (doc ->> id_field) <> '' THEN 'ok' ELSE 'missing_id'
    END,
    business_id: if(verdict = 'ok', doc ->> id_field, NULL),
    doc, is_blank, last_modified
FROM keyed

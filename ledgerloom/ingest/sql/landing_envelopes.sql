SELECT
    line_id, domain,
    raw_id: MAP {
        'customers': 'raw_cust_', 'accounts': 'raw_acct_', 'merchants': 'raw_mer_',
        'transactions': 'raw_txn_', 'product_events': 'raw_pe_', 'kyc_applications': 'raw_kyc_'
    }[domain] || sha256(domain || '|' || line.batch_id || '|' || business_id)[:32],
    payload, raw_record_hash, source_object_key: object_key, source_file_path: 's3://example-landing/' || object_key,
    dt: ifnull(try_cast(doc ->> 'dt' AS DATE), line.dt), batch_id: ifnull(doc ->> 'batch_id', line.batch_id),
    updated_at: ifnull(try_cast(doc ->> 'updated_at' AS TIMESTAMPTZ), TIMESTAMPTZ '2026-04-05 00:00:00Z')
FROM canonical_lines AS line
WHERE verdict = 'ok'

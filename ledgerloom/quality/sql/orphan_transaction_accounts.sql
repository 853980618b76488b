SELECT account_id, orphan_transaction_count: count(*)
FROM (SELECT account_id: doc ->> 'account_id' FROM raw_records WHERE domain = 'transactions')
ANTI JOIN account_versions USING (account_id)
GROUP BY ALL

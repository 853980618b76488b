SELECT
    COLUMNS('^(transaction|account|customer)_id$'), transaction_ts, transaction_date,
    COLUMNS('^(amount|currency|transaction_type|transaction_status|merchant_category)$'),
    COLUMNS('^account_(sub_)?type|^plan_tier(_label)?$|^is_paid_tier'),
    COLUMNS('^(account_status|customer_status|country|batch_id|source_file_path|loaded_at)$')
FROM transactions_enriched

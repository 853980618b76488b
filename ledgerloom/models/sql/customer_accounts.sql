SELECT
    account_id, customer_id, customer_status: kyc_status, country, customer_created_at: created_at,
    COLUMNS('_type|_tier'), account_status, opened_at, account.batch_id,
    source_file_path: ifnull(account.source_file_path, holder.source_file_path), account.loaded_at
FROM labelled_accounts AS account
LEFT JOIN stg_customers AS holder USING (customer_id)

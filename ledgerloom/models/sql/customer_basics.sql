SELECT customer_id, customer_status: kyc_status, country, created_at, batch_id, source_file_path, loaded_at
FROM stg_customers

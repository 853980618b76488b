SELECT * FROM latest_transactions SEMI JOIN stg_accounts USING (account_id, customer_id)

SELECT
    transaction_id, fact.account_id, fact.customer_id,
    transaction_ts: transaction_timestamp, transaction_date: transaction_timestamp::DATE,
    status_updated_at, fact.updated_at, amount, fact.currency, fee_amount, failure_reason,
    transaction_type, transaction_type_label: kind.code_label, transaction_flow: kind.code_group,
    transaction_status: status, payment_method, transaction_status_label: outcome.code_label,
    is_successful_status: outcome.is_success, is_terminal_status: outcome.is_terminal,
    fact.merchant_id, fact.merchant_category, merchant_name, merchant_country, merchant_city,
    merchant_risk_tier: risk_tier, is_high_risk_merchant: is_high_risk,
    COLUMNS('^account_(sub_)?type|^plan_tier|^is_paid_tier'), account_status, customer_status: kyc_status, country,
    fact.batch_id, source_file_path: ifnull(account.source_file_path, holder.source_file_path), fact.loaded_at
FROM stg_transactions AS fact
LEFT JOIN labelled_accounts AS account ON account.account_id = fact.account_id
LEFT JOIN stg_customers AS holder ON holder.customer_id = fact.customer_id
LEFT JOIN stg_merchants AS merchant ON merchant.merchant_id = fact.merchant_id
LEFT JOIN reference_codes AS kind ON kind.code_set = 'transaction_type' AND kind.code_value = transaction_type
LEFT JOIN reference_codes AS outcome ON outcome.code_set = 'transaction_status' AND outcome.code_value = status

SELECT
    signup_date, signup_channel, customers_signed_up: count(*),
    kyc_submitted: count(*) FILTER (has_kyc), kyc_approved: count(*) FILTER (is_kyc_approved),
    accounts_opened: count(*) FILTER (has_account), activated_customers: count(*) FILTER (has_completed_transaction),
    activation_rate: avg(has_completed_transaction::INT)
FROM customer_activation
GROUP BY ALL

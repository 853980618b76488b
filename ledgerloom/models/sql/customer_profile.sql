SELECT
    COLUMNS('^(customer_id|.*_name|email|phone|country|city|created_at|signup_channel)$'),
    COLUMNS('^(.*_segment|employment_status|income_band|latest_.*)$'),
    coalesce(COLUMNS('^(is_kyc_.*)$'), false) AS '\1',
    customer_age: year(age(TIMESTAMP '2026-04-01', date_of_birth::TIMESTAMP))::INT,
    days_since_signup: (DATE '2026-04-01' - created_at::DATE)::INT
FROM stg_customers
LEFT JOIN customer_kyc_status USING (customer_id)

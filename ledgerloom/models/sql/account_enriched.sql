SELECT labelled_accounts.*, signup_channel, customer_segment, latest_kyc_status, risk_segment
FROM labelled_accounts
LEFT JOIN customer_profile USING (customer_id)

SELECT
    event_date: event_timestamp::DATE, event_count: count(*),
    active_customers: count(DISTINCT customer_id), sessions: count(DISTINCT session_id),
    app_opens: count(*) FILTER (event_name = 'app_opened'),
    signup_started: count(*) FILTER (event_name = 'signup_started'),
    signup_completed: count(*) FILTER (event_name = 'signup_completed'),
    kyc_started: count(*) FILTER (event_name = 'kyc_started'),
    kyc_submitted: count(*) FILTER (event_name = 'kyc_submitted'),
    transfer_started: count(*) FILTER (event_name = 'transfer_started'),
    transfer_completed: count(*) FILTER (event_name = 'transfer_completed')
FROM stg_product_events
GROUP BY ALL

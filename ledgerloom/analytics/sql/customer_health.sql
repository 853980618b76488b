SELECT
    customer_id, latest_kyc_status,
    account_count: ifnull(accounts, 0), active_account_count: ifnull(active_accounts, 0),
    transaction_count: ifnull(payments, 0), successful_transaction_count: ifnull(successes, 0),
    successful_volume: ifnull(volume, 0)::DECIMAL(28, 2), last_transaction_at,
    event_count: ifnull(events, 0), session_count: ifnull(sessions, 0), active_days: ifnull(dates, 0), last_event_at
FROM stg_customers
LEFT JOIN customer_kyc_status USING (customer_id)
LEFT JOIN (
    SELECT customer_id, accounts: count(*), active_accounts: count(*) FILTER (account_status = 'active')
    FROM stg_accounts GROUP BY ALL
) USING (customer_id)
LEFT JOIN (
    SELECT
        customer_id, payments: count(*), successes: count(*) FILTER (went_through),
        volume: sum(amount) FILTER (went_through), last_transaction_at: max(transaction_timestamp)
    FROM classified_transactions GROUP BY ALL
) USING (customer_id)
LEFT JOIN (
    SELECT
        customer_id, events: count(*), sessions: count(DISTINCT session_id),
        dates: count(DISTINCT event_timestamp::DATE), last_event_at: max(event_timestamp)
    FROM stg_product_events GROUP BY ALL
) USING (customer_id)

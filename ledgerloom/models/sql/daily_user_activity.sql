SELECT
    activity_date: event_timestamp::DATE, customer_id, platform,
    event_count: count(*), session_count: count(DISTINCT session_id),
    first_event_at: min(event_timestamp), last_event_at: max(event_timestamp),
    used_investment_feature: max(contains(lower(feature_name), 'investment') OR event_name = 'investment_tab_viewed'),
    used_card_feature: max(contains(lower(feature_name), 'card') OR event_name = 'card_screen_viewed'),
    used_transfer_feature: max(
        contains(lower(feature_name), 'transfer') OR event_name IN ('transfer_started', 'transfer_completed')
    )
FROM stg_product_events
GROUP BY ALL

SELECT
    activity_date, platform, daily_active_users: count(DISTINCT customer_id),
    total_events: sum(event_count)::BIGINT, total_sessions: sum(session_count)::BIGINT,
    count(DISTINCT if(COLUMNS('used_(.*)'), customer_id, NULL)) AS '\1_users'
FROM daily_user_activity
GROUP BY ALL

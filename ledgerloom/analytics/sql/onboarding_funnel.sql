WITH registered AS (
    SELECT distinct_id, registered_at: min(event_time)
    FROM events_export WHERE event_name = 'User Registered' GROUP BY ALL
),
submitted AS (
    SELECT *, kyc_submitted_at: (
        SELECT min(event_time) FROM events_export
        WHERE distinct_id = own.distinct_id AND event_name = 'KYC Submitted' AND event_time >= registered_at
    )
    FROM registered AS own
),
approved AS (
    SELECT *, kyc_approved_at: (
        SELECT min(event_time) FROM events_export
        WHERE distinct_id = own.distinct_id AND event_name = 'KYC Approved' AND event_time >= kyc_submitted_at
    )
    FROM submitted AS own
),
activated AS (
    SELECT *, account_activated_at: (
        SELECT min(event_time) FROM events_export
        WHERE distinct_id = own.distinct_id AND event_name = 'Account Activated' AND event_time >= kyc_approved_at
    )
    FROM approved AS own
)
SELECT *, steps_reached: list_count([registered_at, kyc_submitted_at, kyc_approved_at, account_activated_at])::INT
FROM activated

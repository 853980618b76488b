SELECT event_name, event_count: count(*), first_event_time: min(event_time), last_event_time: max(event_time)
FROM events_export
GROUP BY ALL

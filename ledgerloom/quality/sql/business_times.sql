SELECT
    entity: domain, batch_id, loaded_at, id,
    entity_id: doc ->> if(domain = 'transactions', 'transaction_id', 'event_id'),
    happened_at:
        try_cast(doc ->> if(domain = 'transactions', 'transaction_timestamp', 'event_timestamp') AS TIMESTAMPTZ)
FROM raw_records
WHERE domain IN ('transactions', 'product_events')

SELECT
    batch_id, customer_count,
    customer_start: 1 + seed % greatest(99999 - greatest(customer_count, 1), 1),
    account_start: 100000 + seed % greatest(900000 - greatest(5 * customer_count, 1), 1)
FROM (
    SELECT
        batch_id, customer_count: count(DISTINCT doc ->> 'customer_id'),
        seed: ('0x' || sha256(batch_id)[:12])::BIGINT
    FROM raw_records
    WHERE domain = 'customers' AND batch_id IS NOT NULL
    GROUP BY batch_id
)

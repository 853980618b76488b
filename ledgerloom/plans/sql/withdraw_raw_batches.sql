WITH versions AS (
    SELECT
        is_after, domain, id, dt, batch_id, loaded_at, owner: doc ->> 'customer_id', account: doc ->> 'account_id',
        entity_id: CASE domain
            WHEN 'customers' THEN owner WHEN 'accounts' THEN account
            WHEN 'merchants' THEN ifnull(merchant_id, doc ->> 'merchant_id')
            WHEN 'transactions' THEN doc ->> 'transaction_id' WHEN 'product_events' THEN doc ->> 'event_id'
            ELSE doc ->> 'kyc_application_id'
        END,
        version_at: try_cast(CASE domain
            WHEN 'customers' THEN doc ->> 'updated_at'
            WHEN 'transactions' THEN ifnull(doc ->> 'status_updated_at', doc ->> 'updated_at')
        END AS TIMESTAMPTZ)
    FROM (SELECT *, is_after: unnest([false, true]) FROM raw_records)
    WHERE NOT is_after OR (batch_id = '20260313_1107' OR dt = DATE '2026-03-20') IS NOT TRUE
),
winners AS (
    SELECT DISTINCT ON (is_after, domain, entity_id) *
    FROM versions
    WHERE entity_id IS NOT NULL
    ORDER BY version_at DESC NULLS LAST, (loaded_at, dt, batch_id, id) DESC
),
owned AS (
    SELECT * FROM winners SEMI JOIN (SELECT * FROM winners WHERE domain = 'customers') USING (is_after, owner)
),
staged AS (
    SELECT * FROM winners WHERE domain = 'merchants'
    UNION ALL SELECT * FROM owned WHERE domain NOT IN ('merchants', 'transactions')
    UNION ALL SELECT * FROM (SELECT * FROM owned WHERE domain = 'transactions')
    SEMI JOIN (SELECT * FROM owned WHERE domain = 'accounts') USING (is_after, owner, account)
)
SELECT
    model: 'stg_' || domain, entity_id,
    change: CASE WHEN count(*) = 2 THEN 'reverted' WHEN bool_or(is_after) THEN 'added' ELSE 'removed' END,
    batch_id_before: max(batch_id) FILTER (NOT is_after), batch_id_after: max(batch_id) FILTER (is_after)
FROM staged
GROUP BY domain, entity_id
HAVING count(*) = count(DISTINCT id)

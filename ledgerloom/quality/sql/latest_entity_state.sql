WITH named AS (
    SELECT
        *, owner: doc ->> 'customer_id', account: doc ->> 'account_id',
        entity_id: CASE domain
            WHEN 'customers' THEN owner WHEN 'accounts' THEN account WHEN 'transactions' THEN doc ->> 'transaction_id'
            WHEN 'merchants' THEN ifnull(merchant_id, doc ->> 'merchant_id')
        END,
        version_at: if(
            domain = 'transactions',
            try_cast(ifnull(doc ->> 'status_updated_at', doc ->> 'updated_at') AS TIMESTAMPTZ), NULL
        )
    FROM raw_records
),
winners AS (
    SELECT DISTINCT ON (domain, entity_id) *
    FROM named
    WHERE entity_id IS NOT NULL AND CASE domain
        WHEN 'merchants' THEN regexp_full_match(entity_id, 'M\d{6,}')
        ELSE regexp_full_match(owner, 'C\d{5,}') AND (domain = 'customers' OR regexp_full_match(account, 'A\d{6,}'))
    END
    ORDER BY version_at DESC NULLS LAST, loaded_at DESC, dt DESC NULLS LAST, batch_id DESC NULLS LAST, id DESC
)
SELECT entity: domain, entity_id, row_id: id, payload
FROM winners AS own
WHERE CASE domain
    WHEN 'accounts' THEN EXISTS (FROM named WHERE domain = 'customers' AND owner = own.owner)
    WHEN 'transactions'
        THEN EXISTS (FROM named WHERE domain = 'accounts' AND owner = own.owner AND account = own.account)
    ELSE true
END
QUALIFY row_number() OVER (PARTITION BY domain ORDER BY entity_id DESC)
    <= CASE domain WHEN 'accounts' THEN 10000 WHEN 'merchants' THEN 1000 ELSE 5000 END

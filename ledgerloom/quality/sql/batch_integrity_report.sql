WITH ids AS (
    SELECT
        domain, batch_id, customer_id: doc ->> 'customer_id', account_id: doc ->> 'account_id',
        merchant_id: doc ->> 'merchant_id'
    FROM raw_records
),
linked AS (
    SELECT
        *,
        no_customer: NOT EXISTS (
            FROM ids WHERE domain = 'customers' AND batch_id = own.batch_id AND customer_id = own.customer_id
        ),
        no_customer_at_all: NOT EXISTS (FROM ids WHERE domain = 'customers' AND customer_id = own.customer_id),
        no_account: NOT EXISTS (
            FROM ids WHERE domain = 'accounts' AND batch_id = own.batch_id AND account_id = own.account_id
        ),
        no_merchant: NOT EXISTS (
            FROM ids WHERE domain = 'merchants' AND batch_id = own.batch_id AND merchant_id = own.merchant_id
        ),
        no_application: NOT EXISTS (
            FROM ids WHERE domain = 'kyc_applications' AND batch_id = own.batch_id AND customer_id = own.customer_id
        ),
        other_owners: (
            SELECT count(*) FROM ids
            WHERE domain = 'accounts' AND batch_id = own.batch_id AND account_id = own.account_id
                AND customer_id <> own.customer_id
        )
    FROM ids AS own
    WHERE batch_id IS NOT NULL
)
SELECT
    batch_id,
    customer_rows: count(*) FILTER (domain = 'customers'),
    account_rows: count(*) FILTER (domain = 'accounts'),
    merchant_rows: count(*) FILTER (domain = 'merchants'),
    transaction_rows: count(*) FILTER (domain = 'transactions'),
    product_event_rows: count(*) FILTER (domain = 'product_events'),
    kyc_application_rows: count(*) FILTER (domain = 'kyc_applications'),
    accounts_without_customer: count(*) FILTER (domain = 'accounts' AND no_customer),
    transactions_without_account: count(*) FILTER (domain = 'transactions' AND no_account),
    transaction_customer_mismatch: sum(if(domain = 'transactions', other_owners, 0))::BIGINT,
    transactions_without_merchant: count(*) FILTER (domain = 'transactions' AND merchant_id <> '' AND no_merchant),
    product_events_without_customer: count(*) FILTER (domain = 'product_events' AND no_customer),
    product_events_without_account: count(*) FILTER (domain = 'product_events' AND account_id <> '' AND no_account),
    product_event_customer_account_mismatch:
        sum(if(domain = 'product_events' AND account_id <> '', other_owners, 0))::BIGINT,
    kyc_applications_without_customer: count(*) FILTER (domain = 'kyc_applications' AND no_customer_at_all),
    customers_without_kyc: count(*) FILTER (domain = 'customers' AND no_application)
FROM linked
GROUP BY batch_id

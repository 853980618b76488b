WITH people AS (
    SELECT dt, batch_id, customer_id, kinds: list(DISTINCT kind) FROM checked_lines GROUP BY ALL
),
owners AS (
    SELECT DISTINCT ON (dt, batch_id, account_id) dt, batch_id, account_id, owner: customer_id, found: true
    FROM checked_lines
    WHERE kind = 'accounts'
    ORDER BY line_id DESC
),
linked AS (
    SELECT
        *, no_customer: list_contains(kinds, 'customers') IS NOT TRUE,
        other_owner: found AND owner IS DISTINCT FROM customer_id
    FROM checked_lines
    LEFT JOIN people USING (dt, batch_id, customer_id)
    LEFT JOIN owners USING (dt, batch_id, account_id)
)
UNPIVOT (
    SELECT
        dt, batch_id,
        accounts_without_customer: count(*) FILTER (kind = 'accounts' AND no_customer),
        transactions_without_account: count(*) FILTER (kind = 'transactions' AND found IS NULL),
        product_events_without_customer: count(*) FILTER (kind = 'product_events' AND no_customer),
        kyc_applications_without_customer: count(*) FILTER (kind = 'kyc_applications' AND no_customer),
        product_events_without_account:
            count(*) FILTER (kind = 'product_events' AND account_id <> '' AND found IS NULL),
        transaction_customer_mismatch: count(*) FILTER (kind = 'transactions' AND other_owner),
        product_event_customer_account_mismatch: count(*) FILTER (kind = 'product_events' AND other_owner),
        customers_without_account:
            count(DISTINCT customer_id) FILTER (kind = 'customers' AND NOT list_contains(kinds, 'accounts')),
        customers_without_kyc:
            count(DISTINCT customer_id) FILTER (kind = 'customers' AND NOT list_contains(kinds, 'kyc_applications'))
    FROM linked
    GROUP BY ALL
) ON COLUMNS(* EXCLUDE (dt, batch_id)) INTO NAME check_name VALUE violations

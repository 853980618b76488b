WITH fields AS (
    SELECT
        *, channel: lower(trim(ifnull(doc ->> 'signup_channel', ''), ' ')),
        account_type: ifnull(doc ->> 'account_type', ''), sub_type: ifnull(doc ->> 'investment_sub_type', ''),
        transaction_type: ifnull(doc ->> 'transaction_type', ''), event_name: ifnull(doc ->> 'event_name', '')
    FROM checked_lines
)
UNPIVOT (
    SELECT
        dt, batch_id,
        customers_with_null_signup_channel: count(*) FILTER (kind = 'customers' AND channel = ''),
        customers_with_invalid_signup_channel: count(*) FILTER (
            kind = 'customers' AND channel NOT IN ('', 'organic', 'paid_search', 'referral', 'partner', 'social')
        ),
        invalid_account_type: count(*) FILTER (
            kind = 'accounts' AND account_type NOT IN ('savings', 'plus', 'investment', 'super', 'salary')
        ),
        investment_accounts_without_valid_sub_type: count(*) FILTER (
            kind = 'accounts' AND account_type = 'investment' AND sub_type NOT IN ('crypto', 'etf', 'cfd', 'fx')
        ),
        non_investment_accounts_with_investment_sub_type:
            count(*) FILTER (kind = 'accounts' AND account_type <> 'investment' AND sub_type <> ''),
        invalid_transaction_type: count(*) FILTER (
            kind = 'transactions'
            AND transaction_type NOT IN ('card_payment', 'bank_transfer', 'withdrawal', 'deposit')
        ),
        invalid_product_event_name:
            count(*) FILTER (kind = 'product_events' AND event_name NOT IN (FROM accepted_event_names)),
        invalid_product_event_properties: count(*) FILTER (
            kind = 'product_events' AND json_type(doc, '$.event_properties') IS DISTINCT FROM 'OBJECT'
        )
    FROM fields
    GROUP BY ALL
) ON COLUMNS(* EXCLUDE (dt, batch_id)) INTO NAME check_name VALUE violations

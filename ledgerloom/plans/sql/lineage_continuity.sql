UNPIVOT (
    SELECT
        stg_transactions: (SELECT count(*) FROM stg_transactions),
        incremental_transactions: (SELECT count(*) FROM incremental_transactions),
        incremental_transactions_enriched: count(*),
        daily_refresh: (SELECT ifnull(sum(transaction_count), 0)::BIGINT FROM daily_refresh),
        orphans_to_accounts: count(*) FILTER (account_id NOT IN (SELECT account_id FROM stg_accounts)),
        orphans_to_customers: count(*) FILTER (customer_id NOT IN (SELECT customer_id FROM stg_customers))
    FROM incremental_transactions_enriched
) ON COLUMNS(*) INTO NAME metric VALUE row_count

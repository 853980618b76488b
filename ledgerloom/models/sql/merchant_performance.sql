SELECT
    COLUMNS('merchant'), transaction_count: count(*),
    successful_transaction_count: count(*) FILTER (is_successful_status),
    unsuccessful_transaction_count: count(*) FILTER (is_successful_status IS NOT TRUE),
    gross_transaction_volume: sum(amount)::DECIMAL(28, 2), average_transaction_value: avg(amount),
    fee_revenue: ifnull(sum(fee_amount), 0)::DECIMAL(28, 2),
    first_transaction_ts: min(transaction_ts), latest_transaction_ts: max(transaction_ts),
    latest_ingested_at: max(loaded_at)
FROM transactions_enriched
WHERE merchant_id IS NOT NULL
GROUP BY ALL

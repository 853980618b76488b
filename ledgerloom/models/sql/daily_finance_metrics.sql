SELECT
    transaction_date, currency, transaction_count: count(*),
    completed_transaction_count: count(*) FILTER (went_through),
    failed_transaction_count: count(*) FILTER (fell_through),
    gross_transaction_volume: sum(amount)::DECIMAL(28, 2), fee_revenue: 0::DECIMAL(28, 2),
    average_transaction_value: avg(amount),
    transaction_success_rate: completed_transaction_count / transaction_count
FROM classified_transactions
GROUP BY transaction_date, currency

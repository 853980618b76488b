SELECT
    transaction_date, transaction_count: count(*),
    completed_transaction_count: count(*) FILTER (went_through),
    failed_transaction_count: count(*) FILTER (fell_through),
    pending_transaction_count: count(*) FILTER (status = 'pending'),
    gross_transaction_volume: ifnull(sum(amount), 0)::DECIMAL(28, 2),
    completed_transaction_volume: ifnull(sum(amount) FILTER (went_through), 0)::DECIMAL(28, 2),
    fee_revenue: ifnull(sum(fee_amount) FILTER (went_through), 0)::DECIMAL(28, 2),
    average_transaction_amount: avg(amount),
    transaction_success_rate: completed_transaction_count / transaction_count
FROM classified_transactions
GROUP BY transaction_date

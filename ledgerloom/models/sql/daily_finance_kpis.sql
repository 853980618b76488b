SELECT
    transaction_date, currency, transaction_count: count(*),
    approved_transaction_count: count(*) FILTER (went_through),
    declined_transaction_count: count(*) FILTER (status = 'declined'),
    failed_transaction_count: count(*) FILTER (status IN ('failed', 'error')),
    approved_transaction_amount: sum(if(went_through, amount, 0))::DECIMAL(28, 2),
    average_approved_transaction_amount: avg(amount) FILTER (went_through),
    transaction_success_rate: approved_transaction_count / transaction_count
FROM classified_transactions
GROUP BY transaction_date, currency

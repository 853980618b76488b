SELECT
    chart: CASE
        WHEN grouping(day) = 0 THEN 'day' WHEN grouping(status) = 0 THEN 'status'
        WHEN grouping(transaction_type) = 0 THEN 'type'
        WHEN grouping(merchant_category) = 0 THEN 'merchant_category' ELSE 'total'
    END,
    label: coalesce(day, status, transaction_type, merchant_category),
    transaction_count: count(*), gross_volume: ifnull(sum(amount), 0)::DECIMAL(28, 2),
    fee_revenue: ifnull(sum(fee_amount) FILTER (is_successful), 0)::DECIMAL(28, 2),
    success_rate: count(*) FILTER (is_successful) / nullif(count(*), 0)
FROM (SELECT *, transaction_timestamp::DATE::VARCHAR AS day FROM transactions_current)
GROUP BY GROUPING SETS ((), (day), (status), (transaction_type), (merchant_category))

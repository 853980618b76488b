-- A run opens a version if it sees a later time than every run before it.
SELECT * FROM customers_by_run WHERE run > 3
QUALIFY updated_at > ifnull(
    max(updated_at) OVER (PARTITION BY customer_id ORDER BY run ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW),
    '-infinity'
)

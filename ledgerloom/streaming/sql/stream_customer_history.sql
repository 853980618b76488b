SELECT * FROM customer_history_backfill

SELECT
    fact.* EXCLUDE (status_updated_at, updated_at, dt, batch_id, transaction_date, went_through, fell_through),
    status_updated_at: ifnull(status_updated_at, updated_at),
    is_successful: ifnull(is_success, went_through), is_failed: fell_through, is_pending: status = 'pending'
FROM classified_transactions AS fact
LEFT JOIN reference_codes ON code_set = 'transaction_status' AND code_value = status

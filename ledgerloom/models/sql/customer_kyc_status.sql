SELECT DISTINCT ON (customer_id)
    customer_id,
    COLUMNS('^(kyc_.*|risk_score)$') AS 'latest_\1',
    COLUMNS('^(.*_at)$') AS 'latest_kyc_\1',
    COLUMNS('^is_(.*)$') AS 'is_kyc_\1'
FROM kyc_funnel
ORDER BY ifnull(reviewed_at, submitted_at) DESC NULLS FIRST, kyc_application_id DESC

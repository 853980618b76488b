SELECT
    submitted_date: submitted_at::DATE, kyc_status, kyc_level,
    application_count: count(*), avg_risk_score: avg(risk_score),
    approved_count: count(*) FILTER (is_approved), rejected_count: count(*) FILTER (is_rejected),
    manual_review_count: count(*) FILTER (is_manual_review), pending_count: count(*) FILTER (is_pending),
    approval_rate: approved_count / application_count, manual_review_rate: manual_review_count / application_count
FROM kyc_funnel
GROUP BY submitted_date, kyc_status, kyc_level

WITH judged AS (
    SELECT
        dt, batch_id, kind, status: ifnull(doc ->> 'kyc_status', ''),
        reviewed: ifnull(doc ->> 'reviewed_at', '') <> '', explained: ifnull(doc ->> 'rejection_reason', '') <> '',
        null_kyc_status: trim(status, ' ') = '',
        invalid_kyc_status:
            NOT null_kyc_status AND status NOT IN ('pending', 'approved', 'rejected', 'manual_review', 'expired'),
        invalid_kyc_level: ifnull(doc ->> 'kyc_level', '') NOT IN ('basic', 'standard', 'enhanced'),
        invalid_document_type: ifnull(doc ->> 'document_type', '')
            NOT IN ('passport', 'national_id', 'driving_license', 'residence_permit'),
        invalid_review_channel: ifnull(doc ->> 'review_channel', '') NOT IN ('automated', 'manual', 'hybrid'),
        invalid_reviewer_type:
            ifnull(doc ->> 'reviewer_type', '') NOT IN ('system', 'internal_reviewer', 'vendor_reviewer'),
        invalid_risk_score: ifnull(try_cast(doc ->> 'risk_score' AS DOUBLE), -1) NOT BETWEEN 0 AND 100,
        approved_kyc_without_reviewed_at: status = 'approved' AND NOT reviewed,
        rejected_kyc_without_reviewed_at: status = 'rejected' AND NOT reviewed,
        rejected_kyc_without_rejection_reason: status = 'rejected' AND NOT explained,
        pending_kyc_with_review_or_rejection_reason: status = 'pending' AND (reviewed OR explained)
    FROM checked_lines
)
SELECT dt, batch_id, check_name, violations: count(*) FILTER (kind = 'kyc_applications' AND violated)
FROM (UNPIVOT judged ON COLUMNS('^invalid_|_kyc_') INTO NAME check_name VALUE violated)
GROUP BY ALL

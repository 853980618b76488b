SELECT *
FROM (
    SELECT DISTINCT ON (kyc_application_id)
        doc ->> 'kyc_application_id' AS kyc_application_id, doc ->> 'customer_id' AS customer_id,
        try_cast(doc ->> 'submitted_at' AS TIMESTAMPTZ) AS submitted_at,
        try_cast(doc ->> 'reviewed_at' AS TIMESTAMPTZ) AS reviewed_at,
        nullif(lower(doc ->> 'kyc_status'), '') AS kyc_status,
        nullif(lower(doc ->> 'kyc_level'), '') AS kyc_level,
        nullif(doc ->> 'document_type', '') AS document_type,
        nullif(doc ->> 'country', '') AS country,
        try_cast(doc ->> 'risk_score' AS DECIMAL(18, 2)) AS risk_score,
        nullif(doc ->> 'rejection_reason', '') AS rejection_reason,
        nullif(doc ->> 'review_channel', '') AS review_channel,
        nullif(doc ->> 'reviewer_type', '') AS reviewer_type,
        dt, batch_id, loaded_at
    FROM raw_records
    WHERE domain = 'kyc_applications' AND kyc_application_id IS NOT NULL
    ORDER BY (loaded_at, dt, batch_id, id) DESC
)
SEMI JOIN stg_customers USING (customer_id)

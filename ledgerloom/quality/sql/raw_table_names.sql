SELECT
    domain: unnest(['customers', 'accounts', 'merchants', 'transactions', 'product_events', 'kyc_applications']),
    table_name: 'raw_' || domain

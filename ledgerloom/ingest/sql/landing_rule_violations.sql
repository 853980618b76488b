SELECT line_id, rule, domain, business_id, found_value: doc ->> rule
FROM (
    SELECT *, rule: unnest(CASE domain
        WHEN 'customers' THEN ['customer_id']
        WHEN 'accounts' THEN ['customer_id', 'account_id', 'account_type', 'investment_sub_type']
        WHEN 'merchants' THEN ['merchant_id', 'risk_tier']
        WHEN 'transactions' THEN ['customer_id', 'account_id']
    END)
    FROM parsed_lines
    WHERE verdict = 'ok'
)
WHERE NOT regexp_full_match(found_value, CASE rule
    WHEN 'customer_id' THEN 'C\d{5,}' WHEN 'account_id' THEN 'A\d{6,}' WHEN 'merchant_id' THEN 'M\d{6,}'
    WHEN 'risk_tier' THEN 'low|medium|high' WHEN 'account_type' THEN 'savings|plus|investment|super|salary'
    ELSE CASE (doc ->> 'account_type') = 'investment'
        WHEN true THEN 'crypto|etf|cfd|fx' WHEN false THEN '' ELSE '|crypto|etf|cfd|fx'
    END
END)

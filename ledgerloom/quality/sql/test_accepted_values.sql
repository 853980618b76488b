SELECT model, column_name, found_value: boxed[1], row_count: count(*)
FROM tested_values
WHERE CASE column_name
    WHEN 'risk_tier' THEN found_value NOT IN ('low', 'medium', 'high')
    WHEN 'kyc_level' THEN found_value NOT IN ('basic', 'standard', 'enhanced')
    WHEN 'event_name' THEN found_value NOT IN (FROM accepted_event_names)
END
GROUP BY ALL

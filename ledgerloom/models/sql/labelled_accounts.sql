SELECT
    account_id, customer_id,
    account_type, account_type_label: kind.code_label, account_type_group: kind.code_group,
    account_sub_type, account_sub_type_label: sub.code_label, account_sub_type_group: sub.code_group,
    plan_tier, plan_tier_label: tier.code_label, plan_tier_rank: tier.tier_rank, is_paid_tier: tier.is_paid,
    staged.* EXCLUDE (account_id, customer_id, account_type, account_sub_type, plan_tier, dt, source_file_path,
        loaded_at),
    source_file_path, loaded_at
FROM stg_accounts AS staged
LEFT JOIN reference_codes AS kind ON kind.code_set = 'account_type' AND kind.code_value = account_type
LEFT JOIN reference_codes AS sub
    ON sub.code_set = 'account_sub_type' AND sub.code_value = account_sub_type AND sub.parent_code = account_type
LEFT JOIN reference_codes AS tier ON tier.code_set = 'plan_tier' AND tier.code_value = plan_tier

SELECT * EXCLUDE (signup_channel) FROM account_enriched

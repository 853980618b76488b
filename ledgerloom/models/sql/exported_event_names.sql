SELECT *
FROM (
    VALUES
        ('signup_completed', 'User Registered'), ('kyc_submitted', 'KYC Submitted'), ('pin_set', 'PIN Set'),
        ('account_created', 'Account Activated'), ('deposit_completed', 'Account Activated'),
        ('transfer_started', 'Transaction Started'), ('transfer_completed', 'Transaction Completed'),
        ('crypto_buy_clicked', 'Feature Used'), ('card_tapped', 'Feature Used'),
        ('billpay_initiated', 'Feature Used')
) AS names (event_name, exported_name)

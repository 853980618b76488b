SELECT unnest([
    'app_opened', 'signup_started', 'signup_completed', 'kyc_started', 'kyc_submitted', 'kyc_status_viewed',
    'account_created', 'deposit_started', 'deposit_completed', 'transfer_started', 'transfer_completed',
    'investment_tab_viewed', 'crypto_buy_clicked', 'card_screen_viewed'
]) AS accepted

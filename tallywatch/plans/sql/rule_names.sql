[
    'low_balance', 'blacklisted_merchant', 'blacklisted_location', 'high_amount',
    'high_risk_foreign', 'credit_withdrawal'
]

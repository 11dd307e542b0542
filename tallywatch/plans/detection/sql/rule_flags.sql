SELECT
    transaction_id, flag_low_balance, flag_blacklisted_merchant, flag_blacklisted_location,
    flag_high_amount, flag_high_risk_foreign, flag_credit_withdrawal, is_flagged
FROM ${scored_transactions}

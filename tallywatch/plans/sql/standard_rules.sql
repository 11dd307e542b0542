SELECT
    *,
    coalesce(closing_balance < 1000, false) AS flag_low_balance,
    coalesce(merchant IN ('Vision Corp', 'Pinnacle Ltd', 'Omega LLC'), false)
        AS flag_blacklisted_merchant,
    coalesce(location IN ('Lakeview', 'Springfield', 'Newport'), false)
        AS flag_blacklisted_location,
    coalesce(amount > threshold AND NOT isnan(amount), false) AS flag_high_amount,
    coalesce(is_foreign AND is_high_risk_country, false) AS flag_high_risk_foreign,
    coalesce(
        account_type = 'credit' AND transaction_type IN ('withdrawal', 'payment')
            AND amount > 3000 AND NOT isnan(amount),
        false
    ) AS flag_credit_withdrawal,
    [
        flag_low_balance, flag_blacklisted_merchant, flag_blacklisted_location, flag_high_amount,
        flag_high_risk_foreign, flag_credit_withdrawal
    ] AS flags,
    list_contains(flags, true) AS is_flagged,
    array_to_string(list_where([
        'Closing balance < ₹1000', 'Blacklisted merchant', 'Blacklisted location',
        'High transaction amount (>95th percentile)', 'Foreign + High-risk country',
        'Unusual withdrawal on credit account'
    ], flags), '; ') AS reason
FROM $1

SELECT DISTINCT * FROM bank_accounts WHERE account_id IS NOT NULL

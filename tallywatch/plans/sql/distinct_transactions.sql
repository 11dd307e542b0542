SELECT DISTINCT * FROM bank_transactions WHERE transaction_id IS NOT NULL

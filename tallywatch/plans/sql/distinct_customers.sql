SELECT DISTINCT * FROM bank_customers WHERE customer_id IS NOT NULL

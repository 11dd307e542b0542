WITH RECURSIVE links AS ${customer_links},
reached(customer_id, hops, source_id) USING KEY (customer_id) AS (
    SELECT DISTINCT customer_id, 0, customer_id
    FROM bank_customers
    JOIN bank_accounts USING (customer_id)
    JOIN bank_transactions USING (account_id)
    WHERE is_fraud
    UNION ALL
    SELECT other_id, min(hops) + 1, min(source_id)
    FROM reached JOIN links USING (customer_id)
    WHERE other_id NOT IN (SELECT customer_id FROM recurring.reached)
    GROUP BY other_id
)
SELECT * FROM reached

SELECT
    customer_id, event_time::DATE AS event_date, count(*) AS pieces,
    count(DISTINCT account_id) AS accounts, sum(cents)::DOUBLE AS total_amount
FROM ${valid_transactions} t
JOIN ${distinct_accounts} a USING (account_id)
WHERE t.account_type = 'credit' AND transaction_type IN ('withdrawal', 'payment')
    AND cents > 0 AND cents <= 3000 AND customer_id IS NOT NULL
GROUP BY customer_id, event_date
HAVING pieces >= 3 AND sum(cents) > 3000

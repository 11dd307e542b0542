SELECT
    customer_id, count(DISTINCT a.account_id) AS accounts, count(transaction_id) AS transactions,
    count(*) FILTER (is_flagged) AS flagged,
    coalesce(sum(cents) FILTER (is_flagged), 0)::DOUBLE AS flagged_amount,
    max(event_time) FILTER (is_flagged) AS last_flagged_at
FROM ${distinct_customers}
LEFT JOIN ${distinct_accounts} a USING (customer_id)
LEFT JOIN ${scored_transactions} t ON t.account_id = a.account_id
GROUP BY customer_id

SELECT
    ['day_type', 'day', 'type', 'total'][1 + grouping(event_date, account_type)] AS grain,
    event_date, account_type, count(*) AS transactions, count(*) FILTER (is_flagged) AS flagged,
    count(DISTINCT account_id) FILTER (is_flagged) AS flagged_accounts,
    coalesce(sum(cents) FILTER (is_flagged), 0)::DOUBLE AS flagged_amount
FROM (SELECT *, event_time::DATE AS event_date FROM ${scored_transactions})
GROUP BY CUBE (event_date, account_type)
HAVING transactions > 0

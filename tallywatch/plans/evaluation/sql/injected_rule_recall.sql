WITH injected AS ${inject_anomalies},
valid AS ${valid_rows:injected},
booked AS (SELECT * REPLACE (ledger_closing AS closing_balance) FROM ${booked_rows:valid}),
limited AS (SELECT *, ${amount_threshold:booked} AS threshold FROM booked)
SELECT
    fraud_reasons, count(*) AS transactions, count(*) FILTER (is_flagged) AS flagged,
    flagged / transactions AS flagged_share
FROM ${standard_rules:limited}
GROUP BY fraud_reasons

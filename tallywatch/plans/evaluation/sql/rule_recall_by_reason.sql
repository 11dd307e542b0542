WITH frauds AS (
    SELECT *, list_distinct([x FOR x IN string_split(fraud_reasons, ', ') IF x <> '']) AS pieces
    FROM ${rule_verdicts}
    WHERE is_fraud
)
SELECT
    fraud_reason, rule_name, count(*) AS frauds, count(*) FILTER (fired) AS caught,
    caught / count(*) AS recall_rate
FROM (SELECT *, unnest(if(len(pieces) > 0, pieces, ['unspecified'])) AS fraud_reason FROM frauds)
GROUP BY fraud_reason, rule_name

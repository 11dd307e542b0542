SELECT
    rule_name,
    count(*) FILTER (fired AND is_fraud) AS true_positives,
    count(*) FILTER (fired AND NOT is_fraud) AS false_positives,
    count(*) FILTER (NOT fired AND is_fraud) AS false_negatives,
    count(*) FILTER (NOT fired AND NOT is_fraud) AS true_negatives,
    true_positives / nullif(true_positives + false_positives, 0) AS precision_rate,
    true_positives / nullif(true_positives + false_negatives, 0) AS recall_rate
FROM (SELECT unnest(list_append(${rule_names}, 'any')) AS rule_name)
LEFT JOIN ${rule_verdicts} USING (rule_name)
GROUP BY rule_name

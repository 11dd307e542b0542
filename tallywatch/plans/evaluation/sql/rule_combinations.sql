SELECT
    if(is_flagged, array_to_string(list_where(${rule_names}, flags), '+'), 'none') AS rule_names,
    count(*) AS transactions,
    count(*) FILTER (is_fraud) AS frauds,
    coalesce(sum(cents) FILTER (is_fraud), 0)::DOUBLE AS fraud_amount
FROM ${scored_transactions}
GROUP BY rule_names

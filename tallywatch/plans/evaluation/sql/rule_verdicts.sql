SELECT
    *,
    unnest(list_append(${rule_names}, 'any')) AS rule_name,
    unnest(list_append(flags, is_flagged)) AS fired
FROM ${scored_transactions}

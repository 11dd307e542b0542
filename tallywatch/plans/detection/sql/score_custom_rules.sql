WITH cells AS (
    SELECT
        transaction_id, r.*,
        nullif(CASE field_name
            WHEN 'amount' THEN amount
            WHEN 'opening_balance' THEN opening_balance
            WHEN 'closing_balance' THEN closing_balance
        END, 'NaN'::DOUBLE) AS number,
        CASE field_name
            WHEN 'transaction_id' THEN transaction_id
            WHEN 'account_id' THEN account_id
            WHEN 'account_type' THEN account_type
            WHEN 'timestamp' THEN timestamp
            WHEN 'transaction_type' THEN transaction_type
            WHEN 'merchant' THEN merchant
            WHEN 'location' THEN location
            WHEN 'fraud_reasons' THEN fraud_reasons
        END AS text,
        CASE field_name
            WHEN 'is_foreign' THEN is_foreign
            WHEN 'is_high_risk_country' THEN is_high_risk_country
            WHEN 'is_fraud' THEN is_fraud
        END AS flag
    FROM ${distinct_transactions}, rule_terms r
),
sorted AS (
    SELECT
        term_id, list(number ORDER BY number) AS numbers,
        1 + number_arg::DECIMAL(18, 15) * (count(*) - 1) AS place
    FROM cells
    WHERE comparison = 'gt_percentile' AND number_arg BETWEEN 0 AND 1 AND number IS NOT NULL
    GROUP BY term_id, number_arg
),
percentiles AS (
    SELECT
        term_id, numbers[floor(place)::BIGINT] AS low, numbers[ceil(place)::BIGINT] AS high,
        if(low = high, low, low + (high - low) * (place - floor(place))) AS percentile
    FROM sorted
),
fired AS (
    SELECT transaction_id, rule_name
    FROM cells LEFT JOIN percentiles USING (term_id)
    GROUP BY transaction_id, rule_name
    HAVING bool_and(coalesce(CASE comparison
        WHEN 'lt' THEN number < nullif(number_arg, 'NaN'::DOUBLE)
        WHEN 'gt' THEN number > number_arg
        WHEN 'gt_percentile' THEN number > percentile
        WHEN 'one_of' THEN list_contains(text_args, text)
        WHEN 'is_true' THEN flag
    END, false))
)
SELECT
    transaction_id, count(*)::INTEGER AS rule_count,
    string_agg(rule_name, '; ' ORDER BY rule_name) AS rule_names
FROM fired
GROUP BY transaction_id

WITH baskets AS (
    SELECT is_fraud, [item FOR item IN [
        'account_type=' || nullif(account_type, ''), 'is_foreign=' || is_foreign,
        'is_high_risk_country=' || is_high_risk_country, 'location=' || nullif(location, ''),
        'merchant=' || nullif(merchant, ''), 'transaction_type=' || nullif(transaction_type, '')
    ] IF item IS NOT NULL] AS items
    FROM ${distinct_transactions}
    WHERE is_fraud IS NOT NULL
),
subsets AS (
    SELECT is_fraud, [items[i + 1] FOR i IN range(len(items)) IF (mask >> i) & 1 = 1] AS chosen
    FROM (SELECT *, unnest(range(1, 1 << len(items))) AS mask FROM baskets)
)
SELECT
    array_to_string(chosen, ' & ') AS pattern, len(chosen)::INTEGER AS item_count,
    count(*) FILTER (is_fraud) AS frauds, count(*) AS matches, frauds / matches AS precision_rate
FROM subsets
GROUP BY chosen
HAVING frauds >= 5 AND 50 * frauds >= (SELECT count(*) FROM baskets WHERE is_fraud)

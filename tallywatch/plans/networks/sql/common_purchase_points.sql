WITH valid AS ${valid_transactions},
visits AS (
    SELECT account_id, ${match_name:merchant} AS merchant_name, EXISTS (
        FROM valid f
        WHERE f.is_fraud AND f.account_id = v.account_id AND f.event_time > v.event_time
            AND f.event_time <= v.event_time + INTERVAL 30 DAYS
    ) AS is_victim
    FROM valid v
    WHERE transaction_type = 'purchase' AND merchant_name IS NOT NULL
)
SELECT
    merchant_name, count(DISTINCT account_id) AS buyers,
    count(DISTINCT account_id) FILTER (is_victim) AS victims, victims / buyers AS victim_share
FROM visits
GROUP BY merchant_name
HAVING victims >= 3

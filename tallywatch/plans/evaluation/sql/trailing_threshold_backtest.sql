WITH valid AS (SELECT event_time::DATE AS event_date, amount, is_fraud FROM ${valid_transactions}),
limits AS (
    SELECT d.event_date, count(amount) AS history_count, quantile_cont(amount, 0.95) AS threshold
    FROM (SELECT DISTINCT event_date FROM valid) d
    LEFT JOIN valid h ON h.event_date BETWEEN d.event_date - 30 AND d.event_date - 1
    GROUP BY d.event_date
)
SELECT
    event_date, history_count, threshold, count(*) AS transactions,
    count(*) FILTER (amount > threshold) AS flagged,
    count(*) FILTER (amount > threshold AND is_fraud) AS flagged_frauds
FROM valid JOIN limits USING (event_date)
GROUP BY event_date, history_count, threshold

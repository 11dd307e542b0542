WITH valid AS ${valid_transactions},
ranked AS (SELECT amount, row_number() OVER (ORDER BY amount) - 1 AS place FROM valid),
places AS (
    SELECT p::INTEGER AS percentile_no, p * (SELECT count(*) - 1 FROM valid) AS hundredths
    FROM range(50, 100) AS percentiles(p)
),
limits AS (
    SELECT percentile_no, a.amount + (b.amount - a.amount) * (hundredths % 100 / 100) AS threshold
    FROM places
    JOIN ranked a ON a.place = hundredths // 100
    JOIN ranked b ON b.place = (hundredths + 99) // 100
)
SELECT
    percentile_no, threshold, count(amount) AS flagged,
    count(*) FILTER (is_fraud) AS true_positives,
    count(*) FILTER (NOT is_fraud) AS false_positives,
    true_positives / nullif(true_positives + false_positives, 0) AS precision_rate,
    true_positives / nullif((SELECT count(*) FROM valid WHERE is_fraud), 0) AS recall_rate
FROM limits LEFT JOIN valid ON amount > threshold
GROUP BY percentile_no, threshold

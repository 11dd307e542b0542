WITH baseline AS (SELECT amount FROM ${distinct_transactions} WHERE ${is_money:amount}),
recent AS (
    SELECT DISTINCT * EXCLUDE (arrived_at, partition_no, msg_offset)
    FROM ${transaction_messages}
    WHERE transaction_id IS NOT NULL AND ${is_money:amount}
),
ranked AS (SELECT amount, row_number() OVER (ORDER BY amount) - 1 AS place FROM baseline),
places AS (
    SELECT unnest([10, 20, 30, 40, 50, 60, 70, 80, 90, 95]) * (count(*) - 1) AS hundredths
    FROM baseline
),
edges AS (
    SELECT a.amount + (b.amount - a.amount) * (hundredths % 100 / 100) AS edge
    FROM places
    JOIN ranked a ON a.place = hundredths // 100
    JOIN ranked b ON b.place = (hundredths + 99) // 100
),
placed AS (
    SELECT is_recent, (SELECT count(*) FROM edges WHERE edge < amount) AS bucket_no
    FROM (SELECT amount, false AS is_recent FROM baseline UNION ALL SELECT amount, true FROM recent)
),
counts AS (
    SELECT
        bucket_no, count(*) FILTER (NOT is_recent) AS baseline_count,
        count(*) FILTER (is_recent) AS recent_count
    FROM range(11) AS buckets(bucket_no) LEFT JOIN placed USING (bucket_no)
    GROUP BY bucket_no
),
shares AS (
    SELECT
        *, (baseline_count + 0.5) / (sum(baseline_count) OVER () + 5.5)::DOUBLE AS b,
        (recent_count + 0.5) / (sum(recent_count) OVER () + 5.5)::DOUBLE AS r
    FROM counts
)
SELECT bucket_no::INTEGER AS bucket_no, baseline_count, recent_count, (r - b) * ln(r / b) AS drift
FROM shares

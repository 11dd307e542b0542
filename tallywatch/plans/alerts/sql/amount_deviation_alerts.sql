SELECT
    transaction_id, account_id,
    count(*) OVER history AS history_count,
    avg(cents) OVER history AS history_mean,
    (cents - history_mean) / stddev_samp(cents) OVER history AS z_score
FROM ${valid_transactions}
WINDOW history AS (
    PARTITION BY account_id ORDER BY event_time, transaction_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY history_count >= 10 AND min(cents) OVER history < max(cents) OVER history AND z_score > 3

WITH periods AS (
    SELECT
        account_id, cents,
        time_bucket(INTERVAL 5 MINUTES, event_time) - to_minutes(unnest([0, 5])) AS window_start
    FROM ${on_time_records}
)
SELECT account_id, window_start, count(*) AS transactions, sum(cents)::DOUBLE AS total_amount
FROM periods
GROUP BY account_id, window_start
HAVING transactions >= 5

SELECT
    transaction_id,
    count(*) OVER last_day AS count_24h,
    coalesce(sum(cents) OVER last_week, 0)::DOUBLE AS amount_7d,
    avg(amount) OVER past AS past_mean,
    date_diff('microsecond', max(event_time) OVER past, event_time) / 1e6 AS seconds_since_last,
    if(merchant IS NULL, NULL, event_time = min(event_time) OVER visits) AS new_merchant,
    (event_time::DATE - ${parse_time:created_at}::DATE)::INTEGER AS account_age_days
FROM ${valid_transactions} t
LEFT JOIN ${distinct_accounts} a USING (account_id)
WINDOW visits AS (PARTITION BY account_id, merchant),
past AS (
    PARTITION BY account_id ORDER BY event_time
    RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
),
last_day AS (
    PARTITION BY account_id ORDER BY event_time
    RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
),
last_week AS (
    PARTITION BY account_id ORDER BY event_time
    RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
)

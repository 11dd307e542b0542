SELECT
    date_trunc('hour', event_time) AS hour_start, transaction_type, count(*) AS transactions,
    sum(cents)::DOUBLE AS total_amount, count(*) FILTER (is_foreign) AS foreign_count
FROM ${on_time_records}
GROUP BY hour_start, transaction_type

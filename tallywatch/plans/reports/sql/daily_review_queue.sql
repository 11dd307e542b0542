WITH worst AS (
    SELECT
        event_time::DATE AS event_date, transaction_id, account_id,
        len(list_where(flags, flags))::INTEGER AS rule_count, amount
    FROM ${scored_transactions}
    WHERE is_flagged
    QUALIFY row_number() OVER (
        PARTITION BY event_date, account_id ORDER BY rule_count DESC, amount DESC, transaction_id
    ) = 1
)
SELECT
    event_date,
    row_number() OVER (
        PARTITION BY event_date ORDER BY rule_count DESC, amount DESC, transaction_id
    )::INTEGER AS queue_no,
    transaction_id, account_id, rule_count, amount
FROM worst
QUALIFY queue_no <= 10

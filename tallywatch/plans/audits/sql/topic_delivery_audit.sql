WITH marked AS (
    SELECT
        *,
        coalesce(
            msg_offset - 1
                - lag(msg_offset) OVER (PARTITION BY topic, partition_no ORDER BY msg_offset),
            0
        ) AS skipped,
        row_number() OVER (PARTITION BY topic, value ORDER BY arrived_at, partition_no, msg_offset)
            AS delivery_no
    FROM topic_messages
)
SELECT
    topic, partition_no, count(*) AS message_count, min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset, count(*) FILTER (skipped > 0) AS gap_count,
    sum(skipped)::BIGINT AS missing_offsets, max(skipped) AS largest_gap,
    count(value) FILTER (delivery_no > 1) AS repeated_values
FROM marked
GROUP BY topic, partition_no

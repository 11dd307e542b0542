WITH messages AS ${transaction_messages}
SELECT DISTINCT * EXCLUDE (arrived_at, partition_no, msg_offset)
FROM ${valid_rows:messages}
WHERE event_time BETWEEN arrived_at - INTERVAL 2 HOURS AND arrived_at + INTERVAL 2 HOURS

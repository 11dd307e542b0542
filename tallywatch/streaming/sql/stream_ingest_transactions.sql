SELECT * EXCLUDE (arrived_at, partition_no, msg_offset) FROM ${transaction_messages}

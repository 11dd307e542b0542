SELECT topic, partition_no, msg_offset, arrived_at, hex(value) AS value_hex FROM topic_messages

('0x' || left(md5('42:$1:' || transaction_id), 8))::BIGINT / 4294967296

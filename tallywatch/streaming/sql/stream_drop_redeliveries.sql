SELECT DISTINCT * FROM ${stream_ingest_transactions} WHERE transaction_id IS NOT NULL

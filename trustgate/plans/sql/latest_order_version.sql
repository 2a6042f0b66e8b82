SELECT data_dir, order_id, customer_id, order_ts, status, amount, ingested_at FROM kept

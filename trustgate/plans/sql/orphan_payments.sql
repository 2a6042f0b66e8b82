SELECT data_dir, payment_id, order_id, paid_ts, amount FROM orphans

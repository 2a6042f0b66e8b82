SELECT data_dir, payment_id, order_id, paid_ts, status, amount FROM stage_payments

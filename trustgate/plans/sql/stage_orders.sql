SELECT data_dir, order_id, customer_id, order_ts, status, amount FROM stage_orders

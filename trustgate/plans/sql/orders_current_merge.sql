SELECT order_id, arg_max(customer_id, (order_ts, data_dir)) AS customer_id, max(order_ts) AS order_ts,
  arg_max(status, (order_ts, data_dir)) AS status, arg_max(amount, (order_ts, data_dir)) AS amount,
  arg_max(data_dir, (order_ts, data_dir)) AS data_dir
FROM stage_orders GROUP BY order_id

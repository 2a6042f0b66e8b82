SELECT l.data_dir, l.order_id, count(*) AS lines,
  count(DISTINCT (l.customer_id, l.order_ts, l.status, l.amount)) AS versions,
  upper(k.status) AS kept_status,
  bool_or(upper(l.status) IS DISTINCT FROM upper(k.status)) AS status_changed
FROM o_lines l JOIN kept k ON k.data_dir = l.data_dir AND k.order_id = l.order_id
WHERE l.has_key GROUP BY l.data_dir, l.order_id, k.status HAVING count(*) >= 2

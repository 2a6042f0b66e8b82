SELECT data_dir, payment_id, count(*) AS lines,
  count(DISTINCT (order_id, paid_ts, status, amount)) AS distinct_lines
FROM p_lines WHERE has_key GROUP BY data_dir, payment_id HAVING count(*) > 1

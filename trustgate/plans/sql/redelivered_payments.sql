SELECT payment_id, count(DISTINCT data_dir) AS drops, min(data_dir) AS first_drop, max(data_dir) AS last_drop,
  count(DISTINCT (order_id, paid_ts, status, amount)) = 1 AS identical
FROM p_lines WHERE has_key GROUP BY payment_id HAVING count(DISTINCT data_dir) >= 2

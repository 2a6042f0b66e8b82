SELECT d.data_dir, s.source,
  coalesce(c.null_keys, 0) AS null_keys, coalesce(c.empty_keys, 0) AS empty_keys, coalesce(c.kept_lines, 0) AS kept_lines
FROM drops d CROSS JOIN (VALUES ('orders'), ('payments')) s(source)
LEFT JOIN (
  SELECT data_dir, 'orders' AS source, count(*) FILTER (WHERE order_id IS NULL) AS null_keys,
         count(*) FILTER (WHERE order_id = '') AS empty_keys, count(*) FILTER (WHERE has_key) AS kept_lines
  FROM o_lines GROUP BY data_dir
  UNION ALL
  SELECT data_dir, 'payments', count(*) FILTER (WHERE payment_id IS NULL),
         count(*) FILTER (WHERE payment_id = ''), count(*) FILTER (WHERE has_key)
  FROM p_lines GROUP BY data_dir) c ON c.data_dir = d.data_dir AND c.source = s.source

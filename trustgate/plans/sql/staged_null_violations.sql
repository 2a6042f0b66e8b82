SELECT d.data_dir, c.source, c.column_name,
  CASE c.column_name
    WHEN 'customer_id' THEN (SELECT count(*) FROM kept k WHERE k.data_dir = d.data_dir AND k.customer_id IS NULL)
    WHEN 'order_ts' THEN (SELECT count(*) FROM kept k WHERE k.data_dir = d.data_dir AND k.order_ts IS NULL)
    WHEN 'order_id' THEN (SELECT count(*) FROM p_lines p WHERE p.data_dir = d.data_dir AND p.has_key AND p.order_id IS NULL)
    WHEN 'paid_ts' THEN (SELECT count(*) FROM p_lines p WHERE p.data_dir = d.data_dir AND p.has_key AND p.paid_ts IS NULL)
    WHEN 'status' THEN CASE c.source
      WHEN 'orders' THEN (SELECT count(*) FROM kept k WHERE k.data_dir = d.data_dir AND k.status IS NULL)
      ELSE (SELECT count(*) FROM p_lines p WHERE p.data_dir = d.data_dir AND p.has_key AND p.status IS NULL) END
  END AS null_rows
FROM drops d CROSS JOIN (VALUES ('orders', 'customer_id'), ('orders', 'order_ts'), ('orders', 'status'),
  ('payments', 'order_id'), ('payments', 'paid_ts'), ('payments', 'status')) c(source, column_name)

SELECT d.data_dir, s.side,
  coalesce(x.rows, 0) AS rows, coalesce(x.shifted_rows, 0) AS shifted_rows,
  CAST(coalesce(x.shifted_amount, 0) AS DECIMAL(28,6)) AS shifted_amount
FROM ok_drops d CROSS JOIN (VALUES ('orders'), ('payments')) s(side)
LEFT JOIN (
  SELECT data_dir, 'orders' AS side, count(*) AS rows,
    count(*) FILTER (WHERE substr(k.order_ts, 1, 10) <> strftime(timezone('UTC', k.inst), '%Y-%m-%d')) AS shifted_rows,
    sum(CASE WHEN substr(k.order_ts, 1, 10) <> strftime(timezone('UTC', k.inst), '%Y-%m-%d')
        THEN (SELECT o.amount FROM stage_orders o WHERE o.data_dir = k.data_dir AND o.order_id = k.order_id) END) AS shifted_amount
  FROM kept k WHERE upper(k.status) = 'PAID' GROUP BY data_dir
  UNION ALL
  SELECT data_dir, 'payments', count(*),
    count(*) FILTER (WHERE substr(p.paid_ts, 1, 10) <> strftime(timezone('UTC', p.inst), '%Y-%m-%d')),
    sum(CASE WHEN substr(p.paid_ts, 1, 10) <> strftime(timezone('UTC', p.inst), '%Y-%m-%d')
        THEN CASE WHEN p.amount IS NULL OR p.amount = '' THEN 0 ELSE CAST(trim(p.amount, E' \t\n\r') AS DECIMAL(18,6)) END END)
  FROM p_lines p WHERE p.has_key AND upper(p.status) = 'PAID' GROUP BY data_dir) x
  ON x.data_dir = d.data_dir AND x.side = s.side

SELECT o.data_dir, o.customer_id, count(*) AS orders, CAST(sum(o.amount) AS DECIMAL(28,6)) AS order_amount,
  CAST(coalesce(sum(p.paid), 0) AS DECIMAL(28,6)) AS paid_amount,
  CAST(coalesce(sum(p.paid), 0) - sum(o.amount) AS DECIMAL(29,6)) AS delta,
  coalesce(sum(p.paid), 0) - sum(o.amount) = 0 AS passed
FROM stage_orders o
LEFT JOIN (SELECT data_dir, order_id, sum(amount) AS paid FROM stage_payments WHERE status = 'PAID' GROUP BY ALL) p
  ON p.data_dir = o.data_dir AND p.order_id = o.order_id
WHERE o.status = 'PAID' GROUP BY o.data_dir, o.customer_id

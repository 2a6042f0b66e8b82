SELECT o.data_dir, o.order_id, o.customer_id, o.order_ts, o.amount FROM stage_orders o
WHERE o.status = 'PAID' AND NOT EXISTS (
  SELECT 1 FROM stage_payments p WHERE p.data_dir = o.data_dir AND p.order_id = o.order_id AND p.status = 'PAID')

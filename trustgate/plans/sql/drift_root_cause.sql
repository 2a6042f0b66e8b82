SELECT s.data_dir, s.metric_date AS day, s.delta,
  CAST(coalesce((SELECT sum(p.amount) FROM stage_payments p
    WHERE p.data_dir = s.data_dir AND p.status = 'PAID' AND CAST(timezone('UTC', p.paid_ts) AS DATE) = s.metric_date
      AND NOT EXISTS (SELECT 1 FROM stage_orders o WHERE o.data_dir = p.data_dir AND o.order_id = p.order_id)), 0) AS DECIMAL(28,6)) AS orphan_amount,
  CAST(coalesce((SELECT sum(p.amount) FROM stage_payments p
    WHERE p.data_dir = s.data_dir AND p.status = 'PAID' AND CAST(timezone('UTC', p.paid_ts) AS DATE) = s.metric_date
      AND EXISTS (SELECT 1 FROM stage_orders o WHERE o.data_dir = p.data_dir AND o.order_id = p.order_id AND o.status <> 'PAID')), 0) AS DECIMAL(28,6)) AS not_paid_order_amount,
  CAST(s.delta
    - coalesce((SELECT sum(p.amount) FROM stage_payments p
        WHERE p.data_dir = s.data_dir AND p.status = 'PAID' AND CAST(timezone('UTC', p.paid_ts) AS DATE) = s.metric_date
          AND NOT EXISTS (SELECT 1 FROM stage_orders o WHERE o.data_dir = p.data_dir AND o.order_id = p.order_id)), 0)
    - coalesce((SELECT sum(p.amount) FROM stage_payments p
        WHERE p.data_dir = s.data_dir AND p.status = 'PAID' AND CAST(timezone('UTC', p.paid_ts) AS DATE) = s.metric_date
          AND EXISTS (SELECT 1 FROM stage_orders o WHERE o.data_dir = p.data_dir AND o.order_id = p.order_id AND o.status <> 'PAID')), 0)
    AS DECIMAL(30,6)) AS other_amount
FROM summary s WHERE s.metric_name = 'paid_amount_daily' AND NOT s.passed

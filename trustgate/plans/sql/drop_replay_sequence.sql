SELECT d.data_dir,
  (SELECT count(*) FROM orphans o WHERE o.data_dir = d.data_dir) AS drop_orphans,
  (SELECT count(*) FROM stage_payments p WHERE p.data_dir = d.data_dir AND p.status = 'PAID'
     AND NOT EXISTS (SELECT 1 FROM stage_orders o WHERE o.order_id = p.order_id AND o.data_dir <= p.data_dir)) AS carried_orphans
FROM ok_drops d

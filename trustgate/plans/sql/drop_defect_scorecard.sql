SELECT d.data_dir,
  (SELECT count(*) FROM o_lines x WHERE x.data_dir = d.data_dir) AS order_lines,
  (SELECT count(*) FROM p_lines x WHERE x.data_dir = d.data_dir) AS payment_lines,
  (SELECT count(*) FROM o_lines x WHERE x.data_dir = d.data_dir AND NOT x.has_key)
  + (SELECT count(*) FROM p_lines x WHERE x.data_dir = d.data_dir AND NOT x.has_key) AS blank_keys,
  (SELECT count(*) FROM o_lines x WHERE x.data_dir = d.data_dir AND x.has_key)
  - (SELECT count(*) FROM (SELECT DISTINCT order_id, customer_id, order_ts, status, amount FROM o_lines x
                           WHERE x.data_dir = d.data_dir AND x.has_key)) AS duplicate_order_lines,
  (SELECT count(*) FROM (SELECT DISTINCT order_id, customer_id, order_ts, status, amount FROM o_lines x
                         WHERE x.data_dir = d.data_dir AND x.has_key))
  - (SELECT count(*) FROM kept x WHERE x.data_dir = d.data_dir) AS superseded_versions,
  CASE WHEN s.reason IS NOT NULL THEN 'ERROR'
       WHEN t.tests_ok AND t.active = 0 AND t.failing = 0 THEN 'SUCCESS' ELSE 'FAIL' END AS status,
  CASE WHEN s.reason IS NULL THEN
    (SELECT count(*) FROM stage_orders o WHERE o.data_dir = d.data_dir AND o.status NOT IN ('PAID', 'CANCELLED'))
    + (SELECT count(*) FROM stage_payments p WHERE p.data_dir = d.data_dir AND p.status NOT IN ('PAID', 'REFUND')) END AS bad_statuses,
  CASE WHEN s.reason IS NULL THEN (SELECT count(*) FROM orphans o WHERE o.data_dir = d.data_dir) END AS orphans,
  t.failing AS failing_metrics
FROM drops d JOIN drop_status s USING (data_dir) LEFT JOIN tallies t USING (data_dir)

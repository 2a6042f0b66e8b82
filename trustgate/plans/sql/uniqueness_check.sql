SELECT d.data_dir, i.input, t.total, t.distinct_ids, t.total = t.distinct_ids AS passed,
  'total=' || t.total || ', distinct=' || t.distinct_ids AS details
FROM ok_drops d CROSS JOIN (VALUES ('staged'), ('raw')) i(input),
LATERAL (SELECT
  CASE WHEN i.input = 'staged' THEN (SELECT count(*) FROM stage_orders o WHERE o.data_dir = d.data_dir)
       ELSE (SELECT count(*) FROM o_lines o WHERE o.data_dir = d.data_dir AND o.has_key) END AS total,
  CASE WHEN i.input = 'staged' THEN (SELECT count(DISTINCT order_id) FROM stage_orders o WHERE o.data_dir = d.data_dir)
       ELSE (SELECT count(DISTINCT order_id) FROM o_lines o WHERE o.data_dir = d.data_dir AND o.has_key) END AS distinct_ids) t

WITH uniques AS (
  SELECT 'run_ledger' AS t, 'run_id,event' AS c, count(*) AS n,
    count(DISTINCT CASE WHEN run_id IS NOT NULL AND event IS NOT NULL THEN (run_id, event) END) AS m FROM run_ledger
  UNION ALL SELECT 'exception_requests', 'mismatch_type,key', count(*),
    count(DISTINCT CASE WHEN mismatch_type IS NOT NULL AND key IS NOT NULL THEN (mismatch_type, key) END)
  FROM exception_requests),
bad AS (
  SELECT 'accepted' AS k, 'run_ledger' AS t, 'status' AS c,
    (SELECT count(*) FROM run_ledger WHERE status NOT IN ('RUNNING', 'SUCCESS', 'FAIL', 'ERROR')) AS n
  UNION ALL SELECT 'accepted', 'orders_raw', 'status', (SELECT count(*) FROM orders_raw WHERE status NOT IN ('PAID', 'CANCELLED'))
  UNION ALL SELECT 'not_blank', 'orders_raw', 'order_id', (SELECT count(*) FROM orders_raw WHERE coalesce(order_id, '') = '')
  UNION ALL SELECT 'not_blank', 'payments_raw', 'order_id', (SELECT count(*) FROM payments_raw WHERE coalesce(order_id, '') = '')
  UNION ALL SELECT 'known', 'payments_raw', 'order_id', (SELECT count(*) FROM payments_raw p WHERE p.order_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM orders_raw o WHERE o.order_id = p.order_id))
  UNION ALL SELECT 'known', 'mismatch_history', 'run_id', (SELECT count(*) FROM mismatch_history h WHERE h.run_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM run_ledger l WHERE l.run_id = h.run_id)))
SELECT 'unique' AS check_type, t AS table_name, c AS column_names, n = m AS passed,
  'total=' || n || ', distinct=' || m AS details FROM uniques
UNION ALL SELECT k, t, c, n = 0, 'bad_rows=' || n FROM bad

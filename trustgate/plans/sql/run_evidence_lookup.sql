WITH r AS (SELECT run_id FROM runs WHERE status IN ('SUCCESS', 'FAIL')
           ORDER BY started_ts DESC NULLS LAST, run_id DESC LIMIT 1)
SELECT r.run_id, 'checks' AS evidence, (SELECT count(*) FROM check_history c WHERE c.run_id = r.run_id) AS rows,
  (SELECT count(*) FROM check_history c WHERE c.run_id = r.run_id AND NOT c.passed) AS failing FROM r
UNION ALL
SELECT r.run_id, 'metrics', (SELECT count(*) FROM metric_history c WHERE c.run_id = r.run_id),
  (SELECT count(*) FROM metric_history c WHERE c.run_id = r.run_id AND NOT c.passed) FROM r
UNION ALL
SELECT r.run_id, 'mismatches', (SELECT count(*) FROM mismatch_history c WHERE c.run_id = r.run_id),
  (SELECT count(*) FROM mismatch_history c WHERE c.run_id = r.run_id AND NOT coalesce(c.suppressed, false)) FROM r

SELECT r.run_id, r.mismatch_count AS ledger_active, coalesce(m.active, 0) AS evidence_active,
  r.failing_metric_count AS ledger_failing, coalesce(k.failing, 0) AS evidence_failing,
  r.suppressed_mismatch_count AS ledger_suppressed, coalesce(m.supp, 0) AS evidence_suppressed,
  coalesce(r.mismatch_count = coalesce(m.active, 0), false)
  AND coalesce(r.failing_metric_count = coalesce(k.failing, 0), false)
  AND (r.suppressed_mismatch_count IS NULL OR r.suppressed_mismatch_count = coalesce(m.supp, 0)) AS consistent
FROM runs r
LEFT JOIN (SELECT run_id, count(*) FILTER (WHERE NOT coalesce(suppressed, false)) AS active,
                  count(*) FILTER (WHERE suppressed) AS supp FROM mismatch_history GROUP BY run_id) m USING (run_id)
LEFT JOIN (SELECT run_id, count(*) FILTER (WHERE NOT passed) AS failing FROM metric_history GROUP BY run_id) k USING (run_id)
WHERE r.status IN ('SUCCESS', 'FAIL')

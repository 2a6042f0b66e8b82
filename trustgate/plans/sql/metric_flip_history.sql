SELECT r.data_dir, m.metric_date, m.metric_name, count(DISTINCT m.run_id) AS runs,
  count(DISTINCT m.run_id) FILTER (WHERE m.passed) AS passed_runs,
  count(DISTINCT m.run_id) FILTER (WHERE m.passed) > 0 AND count(DISTINCT m.run_id) FILTER (WHERE NOT m.passed) > 0 AS flipped,
  arg_max(m.passed, (m.run_ts, m.run_id)) AS last_passed
FROM metric_history m JOIN committed USING (run_id) JOIN runs r USING (run_id)
GROUP BY ALL HAVING count(DISTINCT m.run_id) >= 2

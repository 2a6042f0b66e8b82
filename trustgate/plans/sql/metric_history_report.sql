SELECT row_number() OVER (ORDER BY m.metric_date, m.metric_name, m.run_ts, m.run_id, r.data_dir,
         m.system_a_value, m.system_b_value, m.delta, m.delta_pct NULLS FIRST, m.passed) AS position,
  m.run_id, r.data_dir, m.metric_date, m.metric_name, m.system_a_value, m.system_b_value, m.delta,
  m.delta_pct, m.passed, m.run_ts
FROM metric_history m JOIN committed USING (run_id) LEFT JOIN runs r USING (run_id)

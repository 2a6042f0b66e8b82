SELECT row_number() OVER (ORDER BY run_ts DESC, run_id, test_name, details, passed) AS position,
  run_id, test_name, passed, details, run_ts
FROM check_history JOIN committed USING (run_id)

SELECT CAST(row_number() OVER (ORDER BY started_ts DESC NULLS LAST, run_id) AS INTEGER) AS position,
  run_id, data_dir, status, tests_ok, recon_ok, mismatch_count, suppressed_mismatch_count,
  failing_metric_count, started_ts, finished_ts
FROM runs ORDER BY started_ts DESC NULLS LAST, run_id LIMIT 10

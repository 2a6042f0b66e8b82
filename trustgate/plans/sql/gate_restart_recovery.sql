SELECT data_dir,
  arg_max(run_id, (started_ts, run_id)) AS latest_run_id,
  arg_max(status, (started_ts, run_id)) AS latest_state,
  arg_max(run_id, (started_ts, run_id)) FILTER (WHERE status IN ('SUCCESS', 'FAIL')) AS current_run_id,
  arg_max(status, (started_ts, run_id)) FILTER (WHERE status IN ('SUCCESS', 'FAIL')) AS current_status,
  arg_max(status, (started_ts, run_id)) IN ('RUNNING', 'ERROR') AS needs_rerun
FROM runs GROUP BY data_dir

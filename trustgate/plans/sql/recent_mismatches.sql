SELECT CAST(row_number() OVER (ORDER BY run_ts DESC, run_id, mismatch_type, key, details) AS INTEGER) AS position,
  run_id, mismatch_type, key, details, run_ts, suppressed, exception_ticket_id
FROM mismatch_view ORDER BY run_ts DESC, run_id, mismatch_type, key, details LIMIT 50

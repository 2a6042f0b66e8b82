SELECT mismatch_type, key, count(DISTINCT run_id) AS runs, min(run_ts) AS first_seen,
  max(run_ts) AS last_seen, bool_or(suppressed) AS ever_suppressed
FROM mismatch_view GROUP BY ALL HAVING count(DISTINCT run_id) >= 3

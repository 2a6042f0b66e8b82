SELECT d.data_dir, CAST(t.tol AS DECIMAL(9,6)) AS tolerance,
  (SELECT count(*) FROM aligned a WHERE a.data_dir = d.data_dir AND a.b_amount <> 0
     AND abs(a.a_amount - a.b_amount) > CAST(t.tol AS DECIMAL(9,6)) * abs(a.b_amount)) AS failing_amount_days
FROM ok_drops d CROSS JOIN (VALUES ('0'), ('0.01'), ('0.05'), ('0.17')) t(tol)

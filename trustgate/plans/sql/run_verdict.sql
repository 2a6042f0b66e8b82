SELECT data_dir, tests_ok, active = 0 AND failing = 0 AS recon_ok, CASE WHEN tests_ok AND active = 0 AND failing = 0 THEN 'SUCCESS' ELSE 'FAIL' END AS status FROM tallies

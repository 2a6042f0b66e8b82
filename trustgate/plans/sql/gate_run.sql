SELECT data_dir, CASE WHEN tests_ok AND active = 0 AND failing = 0 THEN 'SUCCESS' ELSE 'FAIL' END AS status,
       tests_ok, active = 0 AND failing = 0 AS recon_ok, active AS mismatch_count,
       suppressed AS suppressed_mismatch_count, failing AS failing_metric_count,
       CAST(NULL AS VARCHAR) AS error_reason
FROM tallies
UNION ALL
SELECT data_dir, 'ERROR', NULL, NULL, NULL, NULL, NULL, reason FROM drop_status WHERE reason IS NOT NULL

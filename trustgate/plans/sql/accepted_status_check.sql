SELECT data_dir, test_name, CAST(substr(details, 10) AS BIGINT) AS bad_rows, passed, details FROM checks
WHERE test_name IN ('orders_status_accepted', 'payments_status_accepted')

SELECT data_dir, reason, bad_lines FROM drop_status WHERE reason IS NOT NULL

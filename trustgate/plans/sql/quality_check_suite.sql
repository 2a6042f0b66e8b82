SELECT data_dir, test_name, passed, details FROM checks

SELECT data_dir, mismatch_type, key, details FROM mismatches

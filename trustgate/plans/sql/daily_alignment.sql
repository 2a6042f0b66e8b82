SELECT data_dir, day, a_amount, b_amount, a_count, b_count FROM aligned

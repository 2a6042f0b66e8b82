SELECT data_dir, day, paid_amount, paid_count FROM side_a

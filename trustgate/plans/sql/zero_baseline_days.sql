SELECT data_dir, day, a_amount, a_count, b_count, a_count = b_count AS count_passed
FROM aligned WHERE b_amount = 0 AND a_amount <> 0

SELECT data_dir, 'payments' AS side, day, paid_amount, paid_count FROM side_a
UNION ALL SELECT data_dir, 'orders', day, paid_amount, paid_count FROM side_b

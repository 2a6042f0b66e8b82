SELECT data_dir, metric_date, metric_name, system_a_value, system_b_value, delta, delta_pct, passed FROM summary

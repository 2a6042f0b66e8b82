SELECT data_dir, active, suppressed FROM tallies

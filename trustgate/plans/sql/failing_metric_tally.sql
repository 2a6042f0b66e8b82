SELECT data_dir, failing FROM tallies

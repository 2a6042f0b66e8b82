SELECT data_dir, active, failing, active = 0 AND failing = 0 AS recon_ok FROM tallies

SELECT * FROM mismatch_view

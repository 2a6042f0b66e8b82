SELECT data_dir, CAST(position AS INTEGER) AS position, mismatch_type, key, details FROM (
  SELECT *, row_number() OVER (PARTITION BY data_dir ORDER BY mismatch_type, key) AS position
  FROM waived WHERE NOT suppressed) WHERE position <= 20

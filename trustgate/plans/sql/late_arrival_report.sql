SELECT data_dir, source, count(*) AS lines,
  count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(inst) > 48 * 3600000000) AS late_lines,
  CAST(floor(max(epoch_us(ingested_at) - epoch_us(inst)) / 3600000000) AS BIGINT) AS max_lag_hours
FROM (SELECT data_dir, 'orders' AS source, ingested_at, inst FROM o_lines
      UNION ALL SELECT data_dir, 'payments', ingested_at, inst FROM p_lines)
WHERE inst IS NOT NULL GROUP BY data_dir, source

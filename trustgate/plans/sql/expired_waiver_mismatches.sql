SELECT w.data_dir, w.mismatch_type, w.key, e.ticket_id, e.expires_at,
  CAST(floor((epoch_us(TIMESTAMPTZ '2026-04-01 00:00:00+00') - epoch_us(e.expires_at)) / 3600000000) AS BIGINT) AS expired_hours
FROM waived w JOIN recon_exceptions e ON e.mismatch_type = w.mismatch_type AND e.key = w.key
WHERE NOT w.suppressed AND e.expires_at <= TIMESTAMPTZ '2026-04-01 00:00:00+00'

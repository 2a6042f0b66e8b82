SELECT mismatch_type, key, ticket_id, expires_at,
  CAST(floor((epoch_us(expires_at) - epoch_us(TIMESTAMPTZ '2026-04-01 00:00:00+00')) / 3600000000) AS BIGINT) AS hours_left
FROM recon_exceptions
WHERE expires_at > TIMESTAMPTZ '2026-04-01 00:00:00+00' AND expires_at <= TIMESTAMPTZ '2026-04-15 00:00:00+00'

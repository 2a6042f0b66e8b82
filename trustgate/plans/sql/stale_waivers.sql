SELECT e.mismatch_type, e.key, e.ticket_id, e.expires_at, e.expires_at > TIMESTAMPTZ '2026-04-01 00:00:00+00' AS live
FROM recon_exceptions e
WHERE NOT EXISTS (SELECT 1 FROM mismatches m WHERE m.mismatch_type = e.mismatch_type AND m.key = e.key)

WITH last AS (
  SELECT mismatch_type, key,
    arg_max(expires_at, (requested_at, expires_at, ticket_id, reason)) AS expires_at,
    arg_max(ticket_id, (requested_at, expires_at, ticket_id, reason)) AS ticket_id,
    arg_max(reason, (requested_at, expires_at, ticket_id, reason)) AS reason,
    min(requested_at) AS first_requested
  FROM exception_requests GROUP BY mismatch_type, key)
SELECT coalesce(c.mismatch_type, l.mismatch_type) AS mismatch_type, coalesce(c.key, l.key) AS key,
  coalesce(l.expires_at, c.expires_at) AS expires_at, coalesce(l.ticket_id, c.ticket_id) AS ticket_id,
  coalesce(l.reason, c.reason) AS reason, coalesce(c.created_ts, l.first_requested) AS created_ts
FROM recon_exceptions c FULL JOIN last l ON c.mismatch_type = l.mismatch_type AND c.key = l.key

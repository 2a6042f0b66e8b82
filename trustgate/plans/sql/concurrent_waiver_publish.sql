WITH last AS (
  SELECT mismatch_type, key,
    max(struct_pack(a := requested_at, b := expires_at, c := ticket_id, d := reason, e := requested_by)) AS r,
    min(requested_at) AS first_requested
  FROM exception_requests GROUP BY mismatch_type, key)
SELECT coalesce(c.mismatch_type, l.mismatch_type) AS mismatch_type, coalesce(c.key, l.key) AS key,
  coalesce(r.b, c.expires_at) AS expires_at, coalesce(r.c, c.ticket_id) AS ticket_id,
  coalesce(r.d, c.reason) AS reason, coalesce(c.created_ts, l.first_requested) AS created_ts, r.e AS published_by
FROM (SELECT DISTINCT * FROM recon_exceptions) c FULL JOIN last l ON c.mismatch_type = l.mismatch_type AND c.key = l.key

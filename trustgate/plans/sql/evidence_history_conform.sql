SELECT run_id, mismatch_type, key, details, run_ts, coalesce(suppressed, false) AS suppressed, exception_ticket_id, exception_expires_at FROM mismatch_history

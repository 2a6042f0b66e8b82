SELECT data_dir, mismatch_type, key, details, suppressed, exception_ticket_id, exception_expires_at FROM waived

SELECT exception_ticket_id AS ticket_id, count(*) AS suppressed_rows, count(DISTINCT data_dir) AS drops,
  CAST(sum(amount) AS DECIMAL(28,6)) AS amount
FROM waived WHERE suppressed GROUP BY exception_ticket_id

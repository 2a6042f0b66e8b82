SELECT source, raw_status, upper(raw_status) AS status,
  CASE WHEN source = 'orders' THEN upper(raw_status) IN ('PAID', 'CANCELLED') ELSE upper(raw_status) IN ('PAID', 'REFUND') END AS accepted,
  count(*) AS lines
FROM (SELECT 'orders' AS source, status AS raw_status FROM o_lines WHERE has_key
      UNION ALL SELECT 'payments', status FROM p_lines WHERE has_key)
GROUP BY source, raw_status

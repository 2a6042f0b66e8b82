SELECT data_dir, CAST(row_number() OVER (PARTITION BY data_dir ORDER BY metric_date,
    CASE WHEN metric_name = 'paid_amount_daily' THEN 0 ELSE 1 END) AS INTEGER) AS position,
  metric_name || ' ' || strftime(metric_date, '%Y-%m-%d') || ': payments=' || regexp_replace(regexp_replace(CAST(system_a_value AS VARCHAR), '0+$', ''), '\.$', '')
  || ' orders=' || regexp_replace(regexp_replace(CAST(system_b_value AS VARCHAR), '0+$', ''), '\.$', '') || ' delta=' || regexp_replace(regexp_replace(CAST(delta AS VARCHAR), '0+$', ''), '\.$', '')
  || CASE WHEN metric_name = 'paid_amount_daily' THEN ' delta_pct=' || regexp_replace(regexp_replace(CAST(delta_pct AS VARCHAR), '0+$', ''), '\.$', '') ELSE '' END AS message
FROM summary WHERE NOT passed

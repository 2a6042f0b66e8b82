SELECT data_dir, 'orders' AS source, order_ts AS value, count(*) AS lines FROM o_lines
WHERE order_ts IS NOT NULL AND inst IS NULL GROUP BY ALL
UNION ALL
SELECT data_dir, 'payments', paid_ts, count(*) FROM p_lines
WHERE paid_ts IS NOT NULL AND inst IS NULL GROUP BY ALL

-- Shared definitions of the gate's staging rules in portable SQL (DuckDB
-- dialect), used to check the DataFrame implementation independently.
-- Defines: o_lines, p_lines (raw lines with parsed instants), kept,
-- drops, drop_status, ok_drops, stage_orders, stage_payments.
o_lines AS (
  SELECT *,
    CASE WHEN regexp_full_match(order_ts, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
         THEN try_cast(order_ts AS TIMESTAMPTZ) END AS inst,
    order_id IS NOT NULL AND order_id <> '' AS has_key
  FROM orders_raw),
p_lines AS (
  SELECT *,
    CASE WHEN regexp_full_match(paid_ts, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
         THEN try_cast(paid_ts AS TIMESTAMPTZ) END AS inst,
    payment_id IS NOT NULL AND payment_id <> '' AS has_key
  FROM payments_raw),
kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY data_dir, order_id
      ORDER BY inst IS NULL DESC, inst DESC NULLS LAST, status DESC NULLS LAST,
               amount DESC NULLS LAST, customer_id DESC NULLS LAST,
               ingested_at DESC NULLS LAST, order_ts DESC NULLS LAST) AS rn
    FROM o_lines WHERE has_key) t
  WHERE rn = 1),
drops AS (SELECT data_dir FROM orders_raw UNION SELECT data_dir FROM payments_raw),
defects AS (
  SELECT d.data_dir,
    (SELECT count(*) FROM o_lines x WHERE x.data_dir = d.data_dir AND x.order_ts IS NOT NULL AND x.inst IS NULL)
    + (SELECT count(*) FROM p_lines x WHERE x.data_dir = d.data_dir AND x.paid_ts IS NOT NULL AND x.inst IS NULL) AS ts_bad,
    (SELECT count(*) FROM kept x WHERE x.data_dir = d.data_dir
       AND (x.customer_id IS NULL OR x.order_ts IS NULL OR x.status IS NULL)) AS order_not_null,
    (SELECT count(*) FROM kept x WHERE x.data_dir = d.data_dir AND x.amount IS NOT NULL AND x.amount <> ''
       AND NOT (regexp_full_match(x.amount, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                AND try_cast(trim(x.amount, E' \t\n\r') AS DECIMAL(18,6)) IS NOT NULL)) AS order_amount,
    (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM p_lines x WHERE x.data_dir = d.data_dir AND x.has_key
       GROUP BY x.payment_id HAVING count(*) > 1)) AS payment_key,
    (SELECT count(*) FROM p_lines x WHERE x.data_dir = d.data_dir AND x.has_key
       AND (x.order_id IS NULL OR x.paid_ts IS NULL OR x.status IS NULL)) AS payment_not_null,
    (SELECT count(*) FROM p_lines x WHERE x.data_dir = d.data_dir AND x.has_key AND x.amount IS NOT NULL AND x.amount <> ''
       AND NOT (regexp_full_match(x.amount, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                AND try_cast(trim(x.amount, E' \t\n\r') AS DECIMAL(18,6)) IS NOT NULL)) AS payment_amount
  FROM drops d),
drop_status AS (
  SELECT data_dir,
    CASE WHEN ts_bad > 0 THEN 'timestamp' WHEN order_not_null > 0 THEN 'order_not_null'
         WHEN order_amount > 0 THEN 'order_amount' WHEN payment_key > 0 THEN 'payment_key'
         WHEN payment_not_null > 0 THEN 'payment_not_null' WHEN payment_amount > 0 THEN 'payment_amount' END AS reason,
    CASE WHEN ts_bad > 0 THEN ts_bad WHEN order_not_null > 0 THEN order_not_null
         WHEN order_amount > 0 THEN order_amount WHEN payment_key > 0 THEN payment_key
         WHEN payment_not_null > 0 THEN payment_not_null WHEN payment_amount > 0 THEN payment_amount END AS bad_lines
  FROM defects),
ok_drops AS (SELECT data_dir FROM drop_status WHERE reason IS NULL),
stage_orders AS (
  SELECT k.data_dir, k.order_id, k.customer_id, k.inst AS order_ts, upper(k.status) AS status,
    CASE WHEN k.amount IS NULL OR k.amount = '' THEN CAST(0 AS DECIMAL(18,6))
         ELSE CAST(trim(k.amount, E' \t\n\r') AS DECIMAL(18,6)) END AS amount,
    CASE WHEN k.amount IS NULL OR k.amount = '' THEN '0' ELSE trim(k.amount, E' \t\n\r') END AS amount_text
  FROM kept k JOIN ok_drops USING (data_dir)),
stage_payments AS (
  SELECT p.data_dir, p.payment_id, p.order_id, p.inst AS paid_ts, upper(p.status) AS status,
    CASE WHEN p.amount IS NULL OR p.amount = '' THEN CAST(0 AS DECIMAL(18,6))
         ELSE CAST(trim(p.amount, E' \t\n\r') AS DECIMAL(18,6)) END AS amount,
    CASE WHEN p.amount IS NULL OR p.amount = '' THEN '0' ELSE trim(p.amount, E' \t\n\r') END AS amount_text
  FROM p_lines p JOIN ok_drops USING (data_dir) WHERE p.has_key),
orphans AS (
  SELECT p.* FROM stage_payments p
  WHERE p.status = 'PAID' AND NOT EXISTS (
    SELECT 1 FROM stage_orders o WHERE o.data_dir = p.data_dir AND o.order_id = p.order_id)),
mismatches AS (
  SELECT data_dir, 'payment_order_missing' AS mismatch_type, payment_id AS key,
         'order_id=' || order_id || ', amount=' || amount_text AS details, amount
  FROM orphans),
live_waivers AS (
  SELECT mismatch_type, key, max(expires_at) AS expires_at, arg_max(ticket_id, expires_at) AS ticket_id
  FROM recon_exceptions WHERE expires_at > TIMESTAMPTZ '2026-04-01 00:00:00+00'
  GROUP BY mismatch_type, key),
waived AS (
  SELECT m.*, w.ticket_id IS NOT NULL AS suppressed, w.ticket_id AS exception_ticket_id,
         w.expires_at AS exception_expires_at
  FROM mismatches m LEFT JOIN live_waivers w USING (mismatch_type, key)),
side_a AS (
  SELECT data_dir, CAST(timezone('UTC', paid_ts) AS DATE) AS day,
         CAST(sum(amount) AS DECIMAL(28,6)) AS paid_amount, count(*) AS paid_count
  FROM stage_payments WHERE status = 'PAID' GROUP BY ALL),
side_b AS (
  SELECT data_dir, CAST(timezone('UTC', order_ts) AS DATE) AS day,
         CAST(sum(amount) AS DECIMAL(28,6)) AS paid_amount, count(*) AS paid_count
  FROM stage_orders WHERE status = 'PAID' GROUP BY ALL),
aligned AS (
  SELECT coalesce(a.data_dir, b.data_dir) AS data_dir, coalesce(a.day, b.day) AS day,
         coalesce(a.paid_amount, 0) AS a_amount, coalesce(b.paid_amount, 0) AS b_amount,
         coalesce(a.paid_count, 0) AS a_count, coalesce(b.paid_count, 0) AS b_count
  FROM side_a a FULL JOIN side_b b ON a.data_dir = b.data_dir AND a.day = b.day),
summary AS (
  SELECT data_dir, day AS metric_date, 'paid_amount_daily' AS metric_name,
         CAST(a_amount AS DECIMAL(28,6)) AS system_a_value, CAST(b_amount AS DECIMAL(28,6)) AS system_b_value,
         CAST(a_amount - b_amount AS DECIMAL(29,6)) AS delta,
         CASE WHEN b_amount = 0 THEN CAST(0 AS DECIMAL(38,9))
              ELSE CAST(round(CAST(a_amount - b_amount AS DOUBLE) / CAST(b_amount AS DOUBLE), 9) AS DECIMAL(38,9)) END AS delta_pct,
         b_amount = 0 OR a_amount = b_amount AS passed
  FROM aligned
  UNION ALL
  SELECT data_dir, day, 'paid_count_daily', CAST(a_count AS DECIMAL(28,6)), CAST(b_count AS DECIMAL(28,6)),
         CAST(a_count - b_count AS DECIMAL(29,6)), NULL, a_count = b_count
  FROM aligned),
checks AS (
  SELECT d.data_dir, 'orders_clean_order_id_unique' AS test_name,
         (SELECT count(*) FROM stage_orders o WHERE o.data_dir = d.data_dir)
         = (SELECT count(DISTINCT order_id) FROM stage_orders o WHERE o.data_dir = d.data_dir) AS passed,
         'total=' || (SELECT count(*) FROM stage_orders o WHERE o.data_dir = d.data_dir)
         || ', distinct=' || (SELECT count(DISTINCT order_id) FROM stage_orders o WHERE o.data_dir = d.data_dir) AS details
  FROM ok_drops d
  UNION ALL
  SELECT d.data_dir, 'orders_status_accepted', n = 0, 'bad_rows=' || n FROM (
    SELECT d.data_dir, (SELECT count(*) FROM stage_orders o WHERE o.data_dir = d.data_dir
                        AND o.status NOT IN ('PAID', 'CANCELLED')) AS n FROM ok_drops d) d
  UNION ALL
  SELECT d.data_dir, 'payments_status_accepted', n = 0, 'bad_rows=' || n FROM (
    SELECT d.data_dir, (SELECT count(*) FROM stage_payments p WHERE p.data_dir = d.data_dir
                        AND p.status NOT IN ('PAID', 'REFUND')) AS n FROM ok_drops d) d
  UNION ALL
  SELECT d.data_dir, 'payments_order_id_not_null', n = 0, 'bad_rows=' || n FROM (
    SELECT d.data_dir, (SELECT count(*) FROM stage_payments p WHERE p.data_dir = d.data_dir
                        AND (p.order_id IS NULL OR p.order_id = '')) AS n FROM ok_drops d) d),
tallies AS (
  SELECT d.data_dir,
    (SELECT count(*) FROM waived w WHERE w.data_dir = d.data_dir AND NOT w.suppressed) AS active,
    (SELECT count(*) FROM waived w WHERE w.data_dir = d.data_dir AND w.suppressed) AS suppressed,
    (SELECT count(*) FROM summary s WHERE s.data_dir = d.data_dir AND NOT s.passed) AS failing,
    (SELECT count(*) FROM checks c WHERE c.data_dir = d.data_dir AND NOT c.passed) = 0 AS tests_ok
  FROM ok_drops d)
,
runs AS (
  SELECT r.run_id,
    coalesce(s.data_dir, f.data_dir) AS data_dir, coalesce(s.git_sha, f.git_sha) AS git_sha,
    s.event_ts AS started_ts, f.event_ts AS finished_ts, coalesce(f.status, 'RUNNING') AS status,
    f.tests_ok, f.recon_ok, f.mismatch_count, f.failing_metric_count, f.suppressed_mismatch_count,
    f.error_message
  FROM (SELECT DISTINCT run_id FROM run_ledger) r
  LEFT JOIN (SELECT run_id, arg_min(data_dir, event_ts) AS data_dir, arg_min(git_sha, event_ts) AS git_sha,
                    min(event_ts) AS event_ts
             FROM run_ledger WHERE event = 'start' GROUP BY run_id) s USING (run_id)
  LEFT JOIN (SELECT * EXCLUDE (rn) FROM (
               SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY event_ts DESC) AS rn
               FROM run_ledger WHERE event = 'finish') WHERE rn = 1) f USING (run_id)),
committed AS (SELECT DISTINCT run_id FROM run_ledger WHERE event = 'finish' AND status IN ('SUCCESS', 'FAIL')),
mismatch_view AS (
  SELECT run_id, mismatch_type, key, details, run_ts, coalesce(suppressed, false) AS suppressed,
         exception_ticket_id, exception_expires_at
  FROM mismatch_history WHERE run_id IN (SELECT run_id FROM committed))

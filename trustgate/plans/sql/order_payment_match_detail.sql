WITH pays AS (
  SELECT data_dir, order_id, CAST(sum(amount) AS DECIMAL(28,6)) AS paid_amount, count(*) AS payments,
         min(CAST(timezone('UTC', paid_ts) AS DATE)) AS d1, max(CAST(timezone('UTC', paid_ts) AS DATE)) AS d2
  FROM stage_payments WHERE status = 'PAID' GROUP BY ALL),
j AS (
  SELECT coalesce(o.data_dir, p.data_dir) AS data_dir, coalesce(o.order_id, p.order_id) AS order_id,
         o.status, o.amount, CAST(timezone('UTC', o.order_ts) AS DATE) AS od, p.paid_amount, p.payments, p.d1, p.d2
  FROM stage_orders o FULL JOIN pays p ON o.data_dir = p.data_dir AND o.order_id = p.order_id)
SELECT data_dir, order_id, CASE WHEN status = 'PAID' THEN amount END AS order_amount, paid_amount,
  coalesce(payments, 0) AS payments,
  CASE WHEN status IS NULL THEN 'orphan_payment' WHEN status <> 'PAID' THEN 'order_not_paid'
       WHEN payments IS NULL THEN 'missing_payment' WHEN amount <> paid_amount THEN 'amount_diff'
       WHEN d1 <> od OR d2 <> od THEN 'day_diff' ELSE 'matched' END AS class
FROM j WHERE status = 'PAID' OR payments IS NOT NULL

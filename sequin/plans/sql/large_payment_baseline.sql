-- Payments over 10000 with the lower median of the account's earlier payments.
WITH paid AS (
  SELECT DISTINCT event_id, user_id, amount, ts FROM transaction_events
  WHERE user_id IS NOT NULL AND amount > 0 AND isfinite(amount)
), ranked AS (
  SELECT *, count(*) OVER w AS earlier_count, quantile_disc(amount, 0.5) OVER w AS usual_amount
  FROM paid
  WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT event_id, user_id, amount, ts, earlier_count, usual_amount, amount / usual_amount
FROM ranked WHERE amount > 10000

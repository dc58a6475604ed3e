-- Payments over 10000 with the account's latest successful login up to their time.
WITH paid AS (
  SELECT DISTINCT event_id, user_id, amount, ts FROM transaction_events
  WHERE user_id IS NOT NULL AND amount > 10000 AND NOT isnan(amount)
), ok AS (
  SELECT user_id, ts, event_id, ip FROM login_events
  WHERE status = 'SUCCESS' AND user_id IS NOT NULL AND ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, ts ORDER BY event_id DESC) = 1
)
SELECT p.event_id, p.user_id, p.amount, p.ts, l.event_id, l.ts, l.ip,
       coalesce(p.ts - l.ts < INTERVAL 2 MINUTE, false)
FROM paid p ASOF LEFT JOIN ok l ON p.user_id = l.user_id AND p.ts >= l.ts

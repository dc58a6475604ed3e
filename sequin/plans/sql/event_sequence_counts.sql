-- Sequences of three adjacent logins and payments of an account within five minutes.
WITH timeline AS (
  SELECT DISTINCT user_id, ts, 0 AS feed, event_id, concat_ws(':', 'login', status) AS step FROM login_events
  WHERE user_id IS NOT NULL AND ts IS NOT NULL
  UNION ALL
  SELECT DISTINCT user_id, ts, 1, event_id, concat_ws(':', 'payment', transaction_type) FROM transaction_events
  WHERE user_id IS NOT NULL AND ts IS NOT NULL
), triples AS (
  SELECT user_id, ts, step, lead(step) OVER w AS second_step, lead(step, 2) OVER w AS third_step, lead(ts, 2) OVER w AS last_ts
  FROM timeline WINDOW w AS (PARTITION BY user_id ORDER BY ts, feed, event_id)
)
SELECT step, second_step, third_step, count(*), count(DISTINCT user_id)
FROM triples WHERE last_ts - ts < INTERVAL 5 MINUTE
GROUP BY ALL

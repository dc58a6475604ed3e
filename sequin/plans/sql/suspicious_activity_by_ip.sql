-- Successful logins from elsewhere, followed within two minutes by the account's next row from a 10. address.
WITH usable AS (
  SELECT DISTINCT event_id, user_id, status, ts, ip FROM login_events WHERE user_id IS NOT NULL AND ts IS NOT NULL
), followed AS (
  SELECT *, lead(CASE WHEN starts_with(ip, '10.') THEN {'id': event_id, 'ts': ts, 'ip': ip} END IGNORE NULLS)
            OVER (PARTITION BY user_id ORDER BY ts, event_id) AS later
  FROM usable
), moved AS (
  SELECT * FROM followed WHERE status = 'SUCCESS' AND later.ts - ts < INTERVAL 2 MINUTE AND ip <> later.ip
), accounts AS (
  SELECT later.ip AS ip, count(DISTINCT user_id) AS n FROM moved GROUP BY later.ip
)
SELECT later.ip, user_id, event_id, later.id, ts, later.ts, moved.ip, n FROM moved JOIN accounts ON accounts.ip = later.ip

-- The alert line of each consecutive-failure match.
WITH u AS (
    SELECT DISTINCT event_id, user_id, status, ts
    FROM login_events WHERE user_id IS NOT NULL AND ts IS NOT NULL
), r AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, event_id) AS rn FROM u
)
SELECT a.user_id, a.event_id AS first_event_id,
       '🚨 安全告警: 用户[' || a.user_id || '] 连续3次登录失败，时间范围：' || CAST(epoch_ms(a.ts) AS VARCHAR)
         || ' - ' || CAST(epoch_ms(c.ts) AS VARCHAR) || '，建议：账户可能被恶意攻击，建议锁定' AS line
FROM r a
JOIN r b ON b.user_id = a.user_id AND b.rn = a.rn + 1
JOIN r c ON c.user_id = a.user_id AND c.rn = a.rn + 2
WHERE a.status = 'FAIL' AND b.status = 'FAIL' AND c.status = 'FAIL'
  AND epoch_us(c.ts) - epoch_us(a.ts) < 300000000

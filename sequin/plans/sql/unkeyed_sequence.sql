-- Three adjacent FAIL rows of the whole input (by ts, event_id) below 5 minutes; no key.
WITH u AS (
    SELECT DISTINCT event_id, user_id, status, ts FROM login_events WHERE ts IS NOT NULL
), r AS (
    SELECT *, row_number() OVER (ORDER BY ts, event_id) AS rn FROM u
)
SELECT a.event_id AS first_event_id, c.event_id AS last_event_id, a.ts AS start_ts, c.ts AS end_ts,
       CAST(length(list_distinct(list_filter([a.user_id, b.user_id, c.user_id], lambda x: x IS NOT NULL))) AS BIGINT) AS user_count
FROM r a
JOIN r b ON b.rn = a.rn + 1
JOIN r c ON c.rn = a.rn + 2
WHERE a.status = 'FAIL' AND b.status = 'FAIL' AND c.status = 'FAIL'
  AND epoch_us(c.ts) - epoch_us(a.ts) < 300000000

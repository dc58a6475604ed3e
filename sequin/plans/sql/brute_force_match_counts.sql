-- Per user: number of brute-force runs and the longest one.
WITH u AS (
    SELECT DISTINCT event_id, user_id, ts
    FROM login_events WHERE user_id IS NOT NULL AND ts IS NOT NULL AND status = 'FAIL'
), r AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, event_id) AS rn FROM u
)
SELECT a.user_id, CAST(count(*) AS BIGINT) AS match_count, CAST(max(b.rn - a.rn + 1) AS BIGINT) AS longest_run
FROM r a JOIN r b ON b.user_id = a.user_id AND b.rn >= a.rn + 4
WHERE epoch_us(b.ts) - epoch_us(a.ts) < 180000000
GROUP BY a.user_id

-- Per ip: number of multi-account brute-force runs, longest run, most accounts in a run.
WITH u AS (
    SELECT DISTINCT event_id, user_id, ts, ip
    FROM login_events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND ip IS NOT NULL AND status = 'FAIL'
), r AS (
    SELECT *, row_number() OVER (PARTITION BY ip ORDER BY ts, event_id) AS rn FROM u
), runs AS (
    SELECT a.ip, a.rn AS lo, b.rn AS hi
    FROM r a JOIN r b ON b.ip = a.ip AND b.rn >= a.rn + 4
    WHERE epoch_us(b.ts) - epoch_us(a.ts) < 180000000
), counted AS (
    SELECT runs.ip, lo, hi, count(DISTINCT m.user_id) AS users
    FROM runs JOIN r m ON m.ip = runs.ip AND m.rn BETWEEN runs.lo AND runs.hi
    GROUP BY ALL
)
SELECT ip, CAST(count(*) AS BIGINT) AS match_count, CAST(max(hi - lo + 1) AS BIGINT) AS longest_run,
       CAST(max(users) AS BIGINT) AS max_users
FROM counted WHERE users >= 2 GROUP BY ip

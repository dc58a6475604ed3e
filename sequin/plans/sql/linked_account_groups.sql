-- Accounts linked by logins from one address within 30 seconds, directly or through others.
WITH RECURSIVE ok AS (
  SELECT DISTINCT ip, user_id, ts FROM login_events
  WHERE status = 'SUCCESS' AND user_id IS NOT NULL AND ts IS NOT NULL AND ip IS NOT NULL
), links AS (
  SELECT DISTINCT a.user_id, b.user_id AS other FROM ok a JOIN ok b
  ON a.ip = b.ip AND a.user_id <> b.user_id AND a.ts - b.ts < INTERVAL 30 SECOND AND b.ts - a.ts < INTERVAL 30 SECOND
), reached AS (
  SELECT user_id, user_id AS other FROM links
  UNION
  SELECT r.user_id, l.other FROM reached r JOIN links l ON r.other = l.user_id
), roots AS (
  SELECT user_id, min(other) AS group_id FROM reached GROUP BY user_id
)
SELECT user_id, group_id, count(*) OVER (PARTITION BY group_id) FROM roots

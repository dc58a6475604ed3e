-- Login rows without an account or a time.
SELECT DISTINCT event_id, CASE WHEN user_id IS NULL THEN 'null_user_id' ELSE 'null_ts' END AS reason, user_id, ts
FROM login_events WHERE user_id IS NULL OR ts IS NULL

-- Distinct successful logins with a time, and their audit line.
SELECT DISTINCT event_id, user_id, ts,
       '✅ 正常登录: 用户[' || coalesce(user_id, 'null') || '] 在 ' || CAST(epoch_ms(ts) AS VARCHAR) || ' 成功登录' AS line
FROM login_events WHERE status = 'SUCCESS' AND ts IS NOT NULL

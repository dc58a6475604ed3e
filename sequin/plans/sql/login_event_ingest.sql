-- One row per distinct event id, values unchanged.
SELECT DISTINCT event_id, user_id, status, ts, ip, ingest_ts FROM login_events

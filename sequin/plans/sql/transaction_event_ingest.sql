-- One row per distinct event id, values unchanged.
SELECT DISTINCT event_id, user_id, amount, transaction_type, ts FROM transaction_events

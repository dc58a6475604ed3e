-- Transactions without an account or a usable amount.
SELECT DISTINCT event_id,
       CASE WHEN user_id IS NULL THEN 'null_user_id' WHEN amount IS NULL THEN 'null_amount' ELSE 'nan_amount' END AS reason,
       user_id, amount
FROM transaction_events WHERE user_id IS NULL OR amount IS NULL OR isnan(amount)

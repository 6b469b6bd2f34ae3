-- Every payment with its UTC and KST time and day.
SELECT payment_id, order_no, member_id, amount, currency, status, method, created_at, approved_at, updated_at, memo, created_at AS ts_utc, CAST(created_at AS DATE) AS dt_utc, created_at + INTERVAL 9 HOUR AS ts_kst, CAST(created_at + INTERVAL 9 HOUR AS DATE) AS dt_kst FROM payments

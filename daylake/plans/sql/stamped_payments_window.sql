-- Payments created in [2024-03-01, 2024-03-04) UTC, stamped in UTC and KST.
SELECT payment_id, order_no, member_id, amount, currency, status, method, created_at, approved_at, updated_at, memo,
       created_at AS ts_utc, CAST(created_at AS DATE) AS dt_utc, created_at + INTERVAL 9 HOUR AS ts_kst, CAST(created_at + INTERVAL 9 HOUR AS DATE) AS dt_kst
FROM payments WHERE created_at >= TIMESTAMP '2024-03-01 00:00:00' AND created_at < TIMESTAMP '2024-03-04 00:00:00'

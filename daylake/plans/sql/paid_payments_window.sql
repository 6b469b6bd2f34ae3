-- Paid or refunded payments of [2024-03-01, 2024-03-04) UTC: chosen columns, stamped.
SELECT payment_id, member_id, amount, currency, created_at AS ts_utc, CAST(created_at AS DATE) AS dt_utc,
       created_at + INTERVAL 9 HOUR AS ts_kst, CAST(created_at + INTERVAL 9 HOUR AS DATE) AS dt_kst
FROM payments
WHERE created_at >= TIMESTAMP '2024-03-01 00:00:00' AND created_at < TIMESTAMP '2024-03-04 00:00:00'
  AND (status = 'paid' OR status = 'refunded')

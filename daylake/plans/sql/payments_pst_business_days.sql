-- Payments whose UTC-8 day is in [2024-03-01, 2024-03-04), with the local clock and day.
SELECT payment_id, order_no, member_id, amount, currency, status, method, created_at, approved_at,
       updated_at, memo, created_at AS ts_utc, created_at - INTERVAL 8 HOUR AS ts_local,
       CAST(created_at - INTERVAL 8 HOUR AS DATE) AS bdate, 'pst' AS timezone_type
FROM payments
WHERE CAST(created_at - INTERVAL 8 HOUR AS DATE) >= DATE '2024-03-01'
  AND CAST(created_at - INTERVAL 8 HOUR AS DATE) < DATE '2024-03-04'

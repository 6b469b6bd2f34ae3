-- Payments of [2024-03-01, 2024-03-04) by UTC day stacked with those by KST day.
SELECT payment_id, order_no, member_id, amount, currency, status, method, created_at, approved_at,
       updated_at, memo, created_at AS ts_utc, CAST(created_at AS DATE) AS bdate,
       created_at + INTERVAL 9 HOUR AS ts_kst, 'utc' AS timezone_type
FROM payments WHERE CAST(created_at AS DATE) >= DATE '2024-03-01' AND CAST(created_at AS DATE) < DATE '2024-03-04'
UNION ALL
SELECT payment_id, order_no, member_id, amount, currency, status, method, created_at, approved_at,
       updated_at, memo, created_at, CAST(created_at + INTERVAL 9 HOUR AS DATE),
       created_at + INTERVAL 9 HOUR, 'kst'
FROM payments
WHERE CAST(created_at + INTERVAL 9 HOUR AS DATE) >= DATE '2024-03-01'
  AND CAST(created_at + INTERVAL 9 HOUR AS DATE) < DATE '2024-03-04'

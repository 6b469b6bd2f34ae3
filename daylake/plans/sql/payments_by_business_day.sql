-- Payment count and amount per UTC and KST day of [2024-03-01, 2024-03-04), currency and status.
WITH z AS (
  SELECT CAST(created_at AS DATE) AS bdate, 'utc' AS timezone_type, currency, status, amount FROM payments
  UNION ALL
  SELECT CAST(created_at + INTERVAL 9 HOUR AS DATE), 'kst', currency, status, amount FROM payments
)
SELECT bdate, timezone_type, currency, status, count(*) AS payments,
       CAST(sum(amount) AS DECIMAL(22, 2)) AS amount
FROM z WHERE bdate >= DATE '2024-03-01' AND bdate < DATE '2024-03-04'
GROUP BY bdate, timezone_type, currency, status

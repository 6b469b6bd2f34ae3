-- Sales by the KST day of approval, reversals by that of the last change, and the running balance per currency.
WITH moves AS (
  SELECT CAST(approved_at + INTERVAL 9 HOUR AS DATE) AS bdate, upper(currency) AS currency, amount AS sold, NULL AS back
  FROM payments WHERE approved_at IS NOT NULL
  UNION ALL
  SELECT CAST(updated_at + INTERVAL 9 HOUR AS DATE), upper(currency), NULL, amount
  FROM payments WHERE approved_at IS NOT NULL AND status IN ('cancelled', 'refunded')
), days AS (
  SELECT bdate, currency, count(sold) AS sales, count(back) AS reversals, CAST(coalesce(sum(sold), 0) AS DECIMAL(22, 2)) AS sales_amount,
         CAST(coalesce(sum(back), 0) AS DECIMAL(22, 2)) AS reversed_amount
  FROM moves WHERE bdate < DATE '2024-03-16' GROUP BY ALL
)
SELECT *, CAST(sum(sales_amount - reversed_amount) OVER (PARTITION BY currency ORDER BY bdate) AS DECIMAL(22, 2)) AS balance FROM days

-- Events, purchases and purchase amount per UTC and KST day of every log row with a time.
WITH s AS (
  SELECT amount, TIMESTAMP '1970-01-01 00:00:00' + to_seconds(created_at) AS t FROM app_logs WHERE created_at IS NOT NULL
), z AS (
  SELECT CAST(t AS DATE) AS bdate, 'utc' AS timezone_type, amount FROM s
  UNION ALL
  SELECT CAST(t + INTERVAL 9 HOUR AS DATE), 'kst', amount FROM s
)
SELECT bdate, timezone_type, count(*) AS events, count(amount) AS purchases,
       CAST(sum(amount) AS DECIMAL(22, 2)) AS purchase_amount
FROM z GROUP BY bdate, timezone_type

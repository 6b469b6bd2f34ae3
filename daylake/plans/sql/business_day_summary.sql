-- Events, distinct users and value in cents per UTC and KST business day, 2024-01-10 to 2024-01-12.
WITH e AS (
  SELECT user_id, value, CAST(ts AS DATE) AS d_utc, CAST(ts + INTERVAL 9 HOUR AS DATE) AS d_kst
  FROM events WHERE ts IS NOT NULL
), z AS (
  SELECT d_utc AS bdate, 'utc' AS timezone_type, user_id, value FROM e
  UNION ALL
  SELECT d_kst, 'kst', user_id, value FROM e
)
SELECT bdate, timezone_type, count(*) AS events, count(DISTINCT user_id) AS users,
       sum(CAST(round(value * 100) AS BIGINT)) AS value_cents
FROM z WHERE bdate >= DATE '2024-01-10' AND bdate < DATE '2024-01-13'
GROUP BY bdate, timezone_type

-- Signups and withdrawals per KST signup month and country, for KST signup days before 2024-03-16.
WITH s AS (
  SELECT country, deleted_at,
         CAST(TIMESTAMP '1970-01-01 00:00:00' + to_seconds(signup_at) + INTERVAL 9 HOUR AS DATE) AS d
  FROM members
)
SELECT strftime(d, '%Y-%m') AS signup_month, country, count(*) AS signups, count(deleted_at) AS withdrawn
FROM s WHERE d < DATE '2024-03-16'
GROUP BY signup_month, country

-- Latest raw log day against the latest activity-mart day, before and after the mart's last day.
WITH s AS (
  SELECT TIMESTAMP '1970-01-01 00:00:00' + to_seconds(created_at) AS t FROM app_logs
  WHERE created_at >= 1709164800 AND created_at < 1709510400
), raw AS (SELECT max(CAST(t AS DATE)) AS m FROM s WHERE t >= TIMESTAMP '2024-03-01'),
days AS (SELECT CAST(t AS DATE) AS d FROM s UNION ALL SELECT CAST(t + INTERVAL 9 HOUR AS DATE) FROM s),
before AS (SELECT max(d) AS m FROM days WHERE d >= DATE '2024-03-01' AND d < DATE '2024-03-03'),
after AS (SELECT max(d) AS m FROM days WHERE d >= DATE '2024-03-01' AND d < DATE '2024-03-04')
SELECT 'before' AS scenario, (SELECT m FROM raw) AS left_max, (SELECT m FROM before) AS right_max,
       (SELECT m FROM raw) IS NOT DISTINCT FROM (SELECT m FROM before) AS fresh
UNION ALL
SELECT 'after', (SELECT m FROM raw), (SELECT m FROM after),
       (SELECT m FROM raw) IS NOT DISTINCT FROM (SELECT m FROM after)

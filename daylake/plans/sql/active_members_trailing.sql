-- Distinct members per UTC and KST day of [2024-03-01, 2024-03-16), over that day, 7 and 30 trailing days.
WITH s AS (
  SELECT member_id, TIMESTAMP '1970-01-01 00:00:00' + to_seconds(created_at) AS t
  FROM app_logs WHERE created_at IS NOT NULL AND member_id IS NOT NULL
), active AS (
  SELECT CAST(t AS DATE) AS day, 'utc' AS timezone_type, member_id FROM s
  UNION
  SELECT CAST(t + INTERVAL 9 HOUR AS DATE), 'kst', member_id FROM s
), calendar AS (
  SELECT CAST(d AS DATE) AS bdate, timezone_type
  FROM generate_series(TIMESTAMP '2024-03-01', TIMESTAMP '2024-03-15', INTERVAL 1 DAY) g(d), (VALUES ('utc'), ('kst')) z(timezone_type)
)
SELECT c.bdate, c.timezone_type,
       count(DISTINCT a.member_id) FILTER (a.day = c.bdate) AS dau,
       count(DISTINCT a.member_id) FILTER (a.day > c.bdate - 7) AS wau,
       count(DISTINCT a.member_id) AS mau
FROM calendar c LEFT JOIN active a ON a.timezone_type = c.timezone_type AND a.day <= c.bdate AND a.day > c.bdate - 30
GROUP BY c.bdate, c.timezone_type

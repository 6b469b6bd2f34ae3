-- Members signed up before 2024-03-16 (UTC and KST day), tagged with their KST signup day.
WITH s AS (SELECT *, TIMESTAMP '1970-01-01 00:00:00' + to_seconds(signup_at) AS t FROM members)
SELECT member_id, nickname, country, grade, signup_at, updated_at, deleted_at, marketing_opt_in,
       t AS ts_utc, t + INTERVAL 9 HOUR AS ts_kst, CAST(t + INTERVAL 9 HOUR AS DATE) AS bdate,
       'kst' AS timezone_type
FROM s WHERE signup_at < 1710547200 AND CAST(t + INTERVAL 9 HOUR AS DATE) < DATE '2024-03-16'

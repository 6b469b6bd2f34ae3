-- Logs whose KST day is in [2024-03-01, 2024-03-04), tagged with that day and zone.
WITH s AS (SELECT *, TIMESTAMP '1970-01-01 00:00:00' + to_seconds(created_at) AS t FROM app_logs)
SELECT log_id, member_id, action, created_at, inserted_at, amount, device_os, app_version, payload,
       t AS ts_utc, t + INTERVAL 9 HOUR AS ts_kst, CAST(t + INTERVAL 9 HOUR AS DATE) AS bdate,
       'kst' AS timezone_type
FROM s WHERE CAST(t + INTERVAL 9 HOUR AS DATE) >= DATE '2024-03-01'
         AND CAST(t + INTERVAL 9 HOUR AS DATE) < DATE '2024-03-04'

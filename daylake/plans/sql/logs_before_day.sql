-- Stamped logs whose UTC day is before 2024-02-20.
WITH s AS (SELECT *, TIMESTAMP '1970-01-01 00:00:00' + to_seconds(created_at) AS t FROM app_logs)
SELECT log_id, member_id, action, created_at, inserted_at, amount, device_os, app_version, payload,
       t AS ts_utc, CAST(t AS DATE) AS dt_utc, t + INTERVAL 9 HOUR AS ts_kst,
       CAST(t + INTERVAL 9 HOUR AS DATE) AS dt_kst
FROM s WHERE CAST(t AS DATE) < DATE '2024-02-20'

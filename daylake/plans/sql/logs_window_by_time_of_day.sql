-- Stamped logs with ts_utc in [2024-03-01, 2024-03-04), ts_utc turned into its date.
WITH s AS (SELECT *, TIMESTAMP '1970-01-01 00:00:00' + to_seconds(created_at) AS t FROM app_logs)
SELECT log_id, member_id, action, created_at, inserted_at, amount, device_os, app_version, payload,
       CAST(t AS DATE) AS ts_utc, CAST(t AS DATE) AS dt_utc, t + INTERVAL 9 HOUR AS ts_kst,
       CAST(t + INTERVAL 9 HOUR AS DATE) AS dt_kst
FROM s WHERE t >= TIMESTAMP '2024-03-01 00:00:00' AND t < TIMESTAMP '2024-03-04 00:00:00'

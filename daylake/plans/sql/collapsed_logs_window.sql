-- Distinct log rows of [2024-03-01, 2024-03-04) UTC with their number of copies, stamped.
WITH d AS (
  SELECT log_id, member_id, action, created_at, inserted_at, amount, device_os, app_version, payload,
         count(*) AS copies
  FROM app_logs WHERE created_at >= 1709251200 AND created_at < 1709510400
  GROUP BY ALL
), s AS (SELECT *, TIMESTAMP '1970-01-01 00:00:00' + to_seconds(created_at) AS t FROM d)
SELECT log_id, member_id, action, created_at, inserted_at, amount, device_os, app_version, payload,
       t AS ts_utc, CAST(t AS DATE) AS dt_utc, t + INTERVAL 9 HOUR AS ts_kst,
       CAST(t + INTERVAL 9 HOUR AS DATE) AS dt_kst, copies
FROM s

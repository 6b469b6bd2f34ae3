-- Distinct (UTC day, action) pairs of logs with created_at in [2024-03-01, 2024-03-04).
SELECT DISTINCT CAST(TIMESTAMP '1970-01-01 00:00:00' + to_seconds(created_at) AS DATE) AS dt_utc, action
FROM app_logs WHERE created_at >= 1709251200 AND created_at < 1709510400

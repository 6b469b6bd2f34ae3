-- Earlier UTC days that got rows arriving in [2024-03-05, 2024-03-06) UTC.
SELECT CAST(TIMESTAMP '1970-01-01 00:00:00' + to_seconds(created_at) AS DATE) AS dt_utc, count(*) AS late_rows
FROM app_logs
WHERE inserted_at >= 1709596800 AND inserted_at < 1709683200 AND created_at IS NOT NULL AND created_at < 1709596800
GROUP BY 1

-- Stamped log rows with an event time, but for those of members who withdrew before 2024-03-16.
WITH s AS (SELECT *, TIMESTAMP '1970-01-01 00:00:00' + to_seconds(created_at) AS t FROM app_logs WHERE created_at IS NOT NULL)
SELECT log_id, member_id, action, created_at, inserted_at, amount, device_os, app_version, payload,
       t AS ts_utc, CAST(t AS DATE) AS dt_utc, t + INTERVAL 9 HOUR AS ts_kst, CAST(t + INTERVAL 9 HOUR AS DATE) AS dt_kst
FROM s
WHERE NOT EXISTS (SELECT 1 FROM members m WHERE m.member_id = s.member_id AND m.deleted_at < epoch(TIMESTAMP '2024-03-16'))

-- Log rows without an event time that arrived in [2024-03-01, 2024-03-04) UTC.
SELECT log_id, member_id, action, created_at, inserted_at, amount, device_os, app_version, payload,
       'null_created_at' AS reason
FROM app_logs WHERE created_at IS NULL AND inserted_at >= 1709251200 AND inserted_at < 1709510400

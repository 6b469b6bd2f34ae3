-- Log rows of [2024-03-01, 2024-03-04) UTC whose payload is present but not valid JSON.
SELECT log_id, member_id, action, created_at,
       CAST(TIMESTAMP '1970-01-01 00:00:00' + to_seconds(created_at) AS DATE) AS dt_utc,
       length(payload) AS payload_chars, 'invalid_json' AS reason
FROM app_logs
WHERE created_at >= 1709251200 AND created_at < 1709510400 AND payload IS NOT NULL AND NOT json_valid(payload)

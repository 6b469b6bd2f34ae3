-- All-time events, distinct members and first and last UTC day per action as stored.
SELECT action, count(*) AS events, count(DISTINCT member_id) AS members,
       min(CAST(TIMESTAMP '1970-01-01 00:00:00' + to_seconds(created_at) AS DATE)) AS first_day,
       max(CAST(TIMESTAMP '1970-01-01 00:00:00' + to_seconds(created_at) AS DATE)) AS last_day
FROM app_logs GROUP BY action

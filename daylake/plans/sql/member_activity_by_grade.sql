-- Distinct active members and their events per KST day of [2024-03-01, 2024-03-04) and grade.
WITH s AS (
  SELECT member_id, CAST(TIMESTAMP '1970-01-01 00:00:00' + to_seconds(created_at) + INTERVAL 9 HOUR AS DATE) AS bdate
  FROM app_logs WHERE created_at IS NOT NULL AND member_id IS NOT NULL
)
SELECT s.bdate, m.grade, count(DISTINCT s.member_id) AS active_members, count(*) AS events
FROM s LEFT JOIN members m ON s.member_id = m.member_id
WHERE s.bdate >= DATE '2024-03-01' AND s.bdate < DATE '2024-03-04'
GROUP BY s.bdate, m.grade

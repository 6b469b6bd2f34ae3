-- Members signed up before KST day 2024-03-16 with their log rows and payments before it.
WITH logs AS (
  SELECT member_id, CAST(TIMESTAMP '1970-01-01 00:00:00' + to_seconds(created_at) + INTERVAL 9 HOUR AS DATE) AS day
  FROM app_logs WHERE created_at IS NOT NULL
), activity AS (
  SELECT member_id, count(*) AS events, count(DISTINCT day) AS active_days, max(day) AS last_active_day
  FROM logs WHERE day < DATE '2024-03-16' GROUP BY member_id
), paid AS (
  SELECT member_id, count(*) AS paid_payments, max(CAST(created_at + INTERVAL 9 HOUR AS DATE)) AS last_paid_day,
         sum(amount) FILTER (upper(currency) = 'KRW') AS paid_krw
  FROM payments WHERE status = 'paid' AND created_at + INTERVAL 9 HOUR < TIMESTAMP '2024-03-16' GROUP BY member_id
)
SELECT m.member_id, m.grade, CAST(TIMESTAMP '1970-01-01 00:00:00' + to_seconds(m.signup_at) + INTERVAL 9 HOUR AS DATE) AS signup_day,
       coalesce(a.events, 0) AS events, coalesce(a.active_days, 0) AS active_days, a.last_active_day,
       coalesce(p.paid_payments, 0) AS paid_payments, p.last_paid_day, CAST(coalesce(p.paid_krw, 0) AS DECIMAL(22, 2)) AS paid_krw
FROM members m LEFT JOIN activity a ON a.member_id = m.member_id LEFT JOIN paid p ON p.member_id = m.member_id
WHERE TIMESTAMP '1970-01-01 00:00:00' + to_seconds(m.signup_at) + INTERVAL 9 HOUR < TIMESTAMP '2024-03-16'

-- Rows per day of each described source load of [2024-03-01, 2024-03-04).
WITH logs AS (
  SELECT CAST(TIMESTAMP '1970-01-01 00:00:00' + to_seconds(created_at) AS DATE) AS day FROM app_logs WHERE created_at IS NOT NULL
), paid AS (
  SELECT CAST(created_at AS DATE) AS day, status, member_id FROM payments
), signups AS (
  SELECT CAST(TIMESTAMP '1970-01-01 09:00:00' + to_seconds(signup_at) AS DATE) AS day FROM members WHERE signup_at IS NOT NULL
), loads AS (
  SELECT unnest(['dl_app_logs.py', 'dl_app_logs_by_action.py']) AS job_file, day FROM logs WHERE day BETWEEN DATE '2024-03-01' AND DATE '2024-03-03'
  UNION ALL SELECT 'dl_payments.py', day FROM paid WHERE day BETWEEN DATE '2024-03-01' AND DATE '2024-03-03'
  UNION ALL SELECT 'dl_paid_payments.py', day FROM paid WHERE status IN ('paid', 'refunded') AND day BETWEEN DATE '2024-03-01' AND DATE '2024-03-03'
  UNION ALL SELECT 'dl_payment_members.py', day FROM paid JOIN members USING (member_id) WHERE day BETWEEN DATE '2024-03-01' AND DATE '2024-03-03'
  UNION ALL SELECT 'dl_members_d.py', day FROM signups WHERE day < DATE '2024-03-04'
  UNION ALL SELECT 'dl_members.py', NULL FROM members
  UNION ALL SELECT 'dl_vip_members.py', NULL FROM members WHERE grade = 'vip'
)
SELECT job_file, day, count(*) AS rows FROM loads GROUP BY job_file, day

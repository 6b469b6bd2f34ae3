-- Payments of [2024-03-01, 2024-03-04) UTC joined to their member's country and grade.
SELECT p.payment_id, p.amount, p.currency, p.created_at, m.member_id, m.country, m.grade,
       p.created_at AS ts_utc, CAST(p.created_at AS DATE) AS dt_utc,
       p.created_at + INTERVAL 9 HOUR AS ts_kst, CAST(p.created_at + INTERVAL 9 HOUR AS DATE) AS dt_kst
FROM payments p JOIN members m ON p.member_id = m.member_id
WHERE p.created_at >= TIMESTAMP '2024-03-01 00:00:00' AND p.created_at < TIMESTAMP '2024-03-04 00:00:00'

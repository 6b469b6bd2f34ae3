SELECT m.write_mode, e.existed, p.payment_id, p.status, CAST(p.created_at AS DATE) AS dt_utc
FROM payments p,
     (VALUES ('ignore'), ('error')) m(write_mode),
     (VALUES (false), (true)) e(existed)
WHERE p.created_at >= TIMESTAMP '2024-03-01' AND p.created_at < TIMESTAMP '2024-03-03'

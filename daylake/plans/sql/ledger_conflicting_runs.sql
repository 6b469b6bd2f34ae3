-- Runs recorded both as succeeded and as failed, with all their ledger rows counted.
SELECT schema_name, table_name, strptime(batch_ts, '%Y-%m-%d %H:%M:%S') AS batch_ts, count(*) AS ledger_rows
FROM load_ledger GROUP BY schema_name, table_name, batch_ts
HAVING count(*) FILTER (WHERE status = 1) > 0 AND count(*) FILTER (WHERE status = 0) > 0

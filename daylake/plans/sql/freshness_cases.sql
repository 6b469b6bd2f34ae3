-- Whether the maxima of two columns agree (NULL-safe), for five pairs of tables.
WITH logs AS (SELECT max(CAST(TIMESTAMP '1970-01-01 00:00:00' + to_seconds(created_at) AS DATE)) AS m FROM app_logs),
stale AS (SELECT max(CAST(TIMESTAMP '1970-01-01 00:00:00' + to_seconds(created_at) AS DATE)) AS m
          FROM app_logs WHERE created_at < 1709510400),
pay AS (SELECT max(CAST(created_at AS DATE)) AS m FROM payments),
txt AS (SELECT CAST(max(batch_bdate) AS DATE) AS l,
               max(CAST(strptime(batch_ts, '%Y-%m-%d %H:%M:%S') AS DATE)) AS r FROM load_ledger)
SELECT 'equal' AS case_name, (SELECT m FROM logs) IS NOT DISTINCT FROM (SELECT m FROM pay) AS fresh
UNION ALL SELECT 'stale', (SELECT m FROM stale) IS NOT DISTINCT FROM (SELECT m FROM pay)
UNION ALL SELECT 'empty_left', CAST(NULL AS DATE) IS NOT DISTINCT FROM (SELECT m FROM pay)
UNION ALL SELECT 'both_empty', CAST(NULL AS DATE) IS NOT DISTINCT FROM CAST(NULL AS DATE)
UNION ALL SELECT 'text_vs_date', (SELECT l FROM txt) IS NOT DISTINCT FROM (SELECT r FROM txt)

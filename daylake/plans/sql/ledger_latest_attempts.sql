-- Latest attempt (a failure wins a tie with a success) and attempt count per load window.
WITH l AS (
  SELECT schema_name, table_name, CAST(start_date AS DATE) AS start_date, CAST(end_date AS DATE) AS end_date,
         strptime(batch_ts, '%Y-%m-%d %H:%M:%S') AS batch_ts, CAST(status AS INTEGER) AS status
  FROM load_ledger
), r AS (
  SELECT *, row_number() OVER w AS rn, count(*) OVER (PARTITION BY schema_name, table_name, start_date, end_date) AS attempts
  FROM l
  WINDOW w AS (PARTITION BY schema_name, table_name, start_date, end_date ORDER BY batch_ts DESC, status ASC)
)
SELECT schema_name, table_name, start_date, end_date, batch_ts AS last_batch_ts, status, attempts
FROM r WHERE rn = 1

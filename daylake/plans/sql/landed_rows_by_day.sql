-- Source and landed rows per UTC day of [2024-03-01, 2024-03-04) after a correct load.
WITH d AS (SELECT CAST(x AS DATE) AS dt_utc FROM generate_series(TIMESTAMP '2024-03-01', TIMESTAMP '2024-03-03', INTERVAL 1 DAY) g(x)),
c AS (
  SELECT CAST(TIMESTAMP '1970-01-01 00:00:00' + to_seconds(created_at) AS DATE) AS dt_utc, count(*) AS n
  FROM app_logs WHERE created_at >= 1709251200 AND created_at < 1709510400 GROUP BY 1
)
SELECT d.dt_utc, coalesce(c.n, 0) AS source_rows, coalesce(c.n, 0) AS lake_rows FROM d LEFT JOIN c USING (dt_utc)

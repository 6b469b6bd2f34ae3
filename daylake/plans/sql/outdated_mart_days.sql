-- Days of downstream tables published before the latest load of an upstream that feeds them.
WITH ok AS (
  SELECT schema_name, table_name, CAST(start_date AS DATE) AS lo, CAST(end_date AS DATE) AS hi, CAST(batch_ts AS TIMESTAMP) AS ts
  FROM load_ledger WHERE status = 1 AND start_date IS NOT NULL
), loads AS (
  SELECT schema_name, table_name, CAST(d AS DATE) AS day, max(ts) AS ts
  FROM ok, generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP) - INTERVAL 1 DAY, INTERVAL 1 DAY) g(d) GROUP BY ALL
), deps AS (
  SELECT DISTINCT schema_name, split_part(regexp_replace(substr(job_file, strpos(job_file, '_') + 1), '\.py$', ''), ' ', 1) AS table_name,
         unnest(depends_on) AS upstream
  FROM job_specs
), fed AS (
  SELECT d.upstream, l.day + n AS bdate, max(l.ts) AS ts
  FROM (SELECT DISTINCT upstream FROM deps) d
  JOIN loads l ON l.schema_name = split_part(d.upstream, '.', 1) AND l.table_name = split_part(d.upstream, '.', 3)
  JOIN (VALUES (0), (1)) s(n) ON n = 0 OR NOT ends_with(l.table_name, '_d')
  GROUP BY ALL
)
SELECT d.schema_name, d.table_name, d.upstream, p.day AS bdate, p.ts AS published_at, f.ts AS upstream_loaded_at
FROM deps d JOIN loads p ON p.schema_name = d.schema_name AND p.table_name = d.table_name
JOIN fed f ON f.upstream = d.upstream AND f.bdate = p.day
WHERE f.ts > p.ts

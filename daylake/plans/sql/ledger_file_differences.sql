-- Loaded days without files, and days with files that no successful load covers, of tables loaded by day.
WITH o AS (SELECT object_key, string_split(object_key, '/') AS p FROM lake_objects),
f AS (
  SELECT p[2] AS schema_name, substr(p[4], length(p[3]) + 2) AS table_name, len(p) = 5 AS direct,
         list_filter(p[5:len(p) - 1], lambda s: contains(s, '='))[1] AS part
  FROM o
  WHERE starts_with(object_key, 'results/') AND len(p) >= 5
    AND NOT list_bool_or(list_transform(p, lambda x: starts_with(x, '_')))
    AND NOT ends_with(object_key, '_$folder$') AND starts_with(p[4], p[3] || '_')
), tables AS (
  SELECT DISTINCT schema_name, table_name FROM load_ledger WHERE start_date IS NOT NULL
  EXCEPT SELECT schema_name, table_name FROM f WHERE direct
), held AS (
  SELECT schema_name, table_name, try_cast(regexp_extract(part, '^[^=]*=(\d{4}-\d{2}-\d{2})$', 1) AS DATE) AS day, count(*) AS files
  FROM f GROUP BY ALL HAVING day IS NOT NULL
), loaded AS (
  SELECT DISTINCT schema_name, table_name,
         CAST(unnest(generate_series(CAST(start_date AS TIMESTAMP), CAST(end_date AS TIMESTAMP) - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS day
  FROM load_ledger WHERE status = 1 AND start_date IS NOT NULL
)
SELECT schema_name, table_name, day, 'no_files' AS problem, 0 AS files
FROM loaded SEMI JOIN tables USING (schema_name, table_name) ANTI JOIN held USING (schema_name, table_name, day)
UNION ALL
SELECT schema_name, table_name, day, 'not_loaded', files
FROM held SEMI JOIN tables USING (schema_name, table_name) ANTI JOIN loaded USING (schema_name, table_name, day)

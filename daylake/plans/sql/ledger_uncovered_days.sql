-- Days of [2024-02-15, 2024-03-16) that no successful windowed load of a table covers.
WITH l AS (
  SELECT schema_name, table_name, CAST(start_date AS DATE) AS s, CAST(end_date AS DATE) AS e, status
  FROM load_ledger WHERE start_date IS NOT NULL
), t AS (SELECT DISTINCT schema_name, table_name FROM l),
d AS (SELECT CAST(x AS DATE) AS gap_day FROM generate_series(TIMESTAMP '2024-02-15', TIMESTAMP '2024-03-15', INTERVAL 1 DAY) g(x))
SELECT t.schema_name, t.table_name, d.gap_day FROM t CROSS JOIN d
WHERE NOT EXISTS (
  SELECT 1 FROM l WHERE l.schema_name = t.schema_name AND l.table_name = t.table_name AND l.status = 1
    AND l.s <= d.gap_day AND d.gap_day < l.e)

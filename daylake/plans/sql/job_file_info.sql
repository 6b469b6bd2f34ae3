-- Layer, table, alias, lake path and effective partition columns of each job file.
WITH j AS (
  SELECT job_file, schema_name, partition_cols, split_part(job_file, '_', 1) AS data_layer,
         regexp_replace(substr(job_file, strpos(job_file, '_') + 1), '\.py$', '') AS rest
  FROM job_specs
), k AS (SELECT *, split_part(rest, ' ', 1) AS table_name FROM j)
SELECT job_file, data_layer, table_name,
       CASE WHEN strpos(rest, ' ') > 0 THEN substr(rest, strpos(rest, ' ') + 1) END AS table_alias,
       'results/' || schema_name || '/' || data_layer || '/' || data_layer || '_' || table_name || '/' AS lake_path,
       coalesce(partition_cols, CASE WHEN ends_with(table_name, '_d') THEN ['bdate'] ELSE ['dt_utc'] END) AS partition_cols,
       ends_with(table_name, '_d') AS is_daily
FROM k

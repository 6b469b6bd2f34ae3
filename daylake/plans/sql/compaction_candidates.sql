-- Lake partitions whose files, compacted to 128 MiB each, would be fewer.
WITH o AS (SELECT *, string_split(object_key, '/') AS p FROM lake_objects),
f AS (
  SELECT p[2] AS schema_name, p[3] AS data_layer, substr(p[4], length(p[3]) + 2) AS table_name,
         array_to_string(p[5:len(p) - 1], '/') AS partition_path, size_bytes
  FROM o
  WHERE starts_with(object_key, 'results/') AND len(p) >= 5
    AND NOT list_bool_or(list_transform(p, lambda x: starts_with(x, '_')))
    AND NOT ends_with(object_key, '_$folder$') AND starts_with(p[4], p[3] || '_')
), g AS (
  SELECT schema_name, data_layer, table_name, partition_path, count(*) AS files, sum(size_bytes) AS bytes
  FROM f GROUP BY ALL
)
SELECT schema_name, data_layer, table_name, partition_path, files, bytes,
       CAST(trunc(bytes / files) AS BIGINT) AS mean_file_bytes,
       CAST(greatest(1, ceil(bytes / 134217728.0)) AS BIGINT) AS compacted_files
FROM g WHERE files > greatest(1, ceil(bytes / 134217728.0))

-- Files, bytes and last write per lake table partition, with decoded partition values.
WITH o AS (SELECT *, string_split(object_key, '/') AS p FROM lake_objects),
f AS (
  SELECT p[2] AS schema_name, p[3] AS data_layer, substr(p[4], length(p[3]) + 2) AS table_name,
         array_to_string(p[5:len(p) - 1], '/') AS partition_path, p[5:len(p) - 1] AS segs,
         size_bytes, last_modified
  FROM o
  WHERE starts_with(object_key, 'results/') AND len(p) >= 5
    AND NOT list_bool_or(list_transform(p, lambda x: starts_with(x, '_')))
    AND NOT ends_with(object_key, '_$folder$') AND starts_with(p[4], p[3] || '_')
)
SELECT schema_name, data_layer, table_name, partition_path,
       list_transform(any_value(segs), lambda s: CASE WHEN regexp_extract(s, '^[^=]*=(.*)$', 1) = '__HIVE_DEFAULT_PARTITION__'
            THEN NULL ELSE url_decode(replace(regexp_extract(s, '^[^=]*=(.*)$', 1), '+', '%2B')) END) AS partition_values,
       count(*) AS files, sum(size_bytes) AS bytes, max(last_modified) AS last_modified
FROM f GROUP BY schema_name, data_layer, table_name, partition_path

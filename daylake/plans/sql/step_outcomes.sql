-- Starts, completions and failures per job and step across all run logs.
WITH l AS (
  SELECT split_part(log_key, '/', 2) AS schema_name, split_part(log_key, '/', 3) AS job,
         regexp_extract(line, ' - (Starting|Completed|Failed) ([^:]+?)(:.*)?$', 1) AS verb,
         regexp_extract(line, ' - (Starting|Completed|Failed) ([^:]+?)(:.*)?$', 2) AS step
  FROM step_logs
)
SELECT schema_name, job, step, count(*) FILTER (WHERE verb = 'Starting') AS starts,
       count(*) FILTER (WHERE verb = 'Completed') AS completions,
       count(*) FILTER (WHERE verb = 'Failed') AS failures
FROM l WHERE verb <> '' GROUP BY ALL

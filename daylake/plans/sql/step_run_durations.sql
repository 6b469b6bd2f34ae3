-- Each Starting line of the run logs, closed by the first later Completed or Failed line of its step
-- in the same log unless another start of that step comes first; seconds between the two lines.
WITH ev AS (
  SELECT log_key, line_no,
         regexp_extract(line, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}),(\d{3}) - (Starting|Completed|Failed) ([^:]+?)(:.*)?$', 3) AS verb,
         regexp_extract(line, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}),(\d{3}) - (Starting|Completed|Failed) ([^:]+?)(:.*)?$', 4) AS step,
         TRY_CAST(regexp_extract(line, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}),(\d{3}) - ', 1) || '.'
                  || regexp_extract(line, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}),(\d{3}) - ', 2) AS TIMESTAMP) AS written_at
  FROM step_logs
  WHERE line_no IS NOT NULL
),
timed AS (SELECT * FROM ev WHERE verb <> ''),
marked AS (
  SELECT *, max(CASE WHEN verb = 'Starting' THEN line_no END) OVER (
           PARTITION BY log_key, step ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS opened
  FROM timed
),
closed AS (
  SELECT log_key, step, opened AS start_line_no, min({'l': line_no, 'v': verb, 'a': written_at}) AS c
  FROM marked WHERE verb <> 'Starting' AND opened IS NOT NULL
  GROUP BY log_key, step, opened
)
SELECT split_part(s.log_key, '/', 2) AS schema_name, split_part(s.log_key, '/', 3) AS job,
       TRY_CAST(split_part(s.log_key, '/', 4) AS DATE) AS run_day, s.log_key, s.step,
       s.line_no AS start_line_no, s.written_at AS started_at, c.c.v AS outcome, c.c.l AS outcome_line_no,
       c.c.a AS ended_at, (epoch_us(c.c.a) - epoch_us(s.written_at)) / 1000000.0 AS seconds
FROM timed s
LEFT JOIN closed c ON c.log_key = s.log_key AND c.step = s.step AND c.start_line_no = s.line_no
WHERE s.verb = 'Starting'

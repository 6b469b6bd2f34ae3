-- Last recorded step outcome per run log and the step a restart begins at.
WITH jobs AS (
  SELECT job_file, replace(regexp_replace(job_file, '\.py$', ''), ' ', '_') AS job, steps FROM job_specs
), steps AS (
  SELECT job, generate_subscripts(steps, 1) AS pos, unnest(steps) AS step FROM jobs
), logs AS (
  SELECT log_key, line_no, line, split_part(log_key, '/', 3) AS job FROM step_logs
), m AS (
  SELECT l.log_key, l.line_no, l.line, arg_min(s.step, s.pos) AS step
  FROM logs l JOIN steps s ON l.job = s.job
  WHERE (contains(l.line, 'Completed') OR contains(l.line, 'Failed')) AND contains(l.line, s.step)
  GROUP BY l.log_key, l.line_no, l.line
), d AS (
  SELECT log_key, arg_max(line_no, line_no) AS line_no, arg_max(step, line_no) AS step,
         arg_max(CASE WHEN contains(line, 'Completed') THEN 'Completed' ELSE 'Failed' END, line_no) AS status
  FROM m GROUP BY log_key
), k AS (SELECT DISTINCT log_key, job FROM logs)
SELECT k.log_key, j.job_file, d.line_no AS last_line_no, d.step AS last_step, d.status AS last_status,
       CASE WHEN d.log_key IS NULL OR (d.step = j.steps[len(j.steps)] AND d.status = 'Completed')
            THEN j.steps[1] ELSE d.step END AS resume_step
FROM k LEFT JOIN jobs j ON k.job = j.job LEFT JOIN d ON k.log_key = d.log_key

-- Visits (rows of a member at most 1800 seconds apart) by the KST day of their first row.
WITH rows AS (
  SELECT DISTINCT ON (log_id) log_id, member_id, created_at AS t, lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) AS action
  FROM app_logs WHERE member_id IS NOT NULL AND created_at IS NOT NULL
), marked AS (
  SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY member_id ORDER BY t, log_id) > 1800 THEN 1 ELSE 0 END AS begins FROM rows
), numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY member_id ORDER BY t, log_id) AS visit FROM marked
), visits AS (
  SELECT member_id, min(t) AS first, max(t) AS last, count(*) AS events,
         coalesce(bool_or(action = 'add_to_cart'), false) AS cart, coalesce(bool_or(action = 'purchase'), false) AS purchase
  FROM numbered GROUP BY member_id, visit
)
SELECT CAST(TIMESTAMP '1970-01-01 09:00:00' + to_seconds(first) AS DATE) AS bdate, count(*) AS visits,
       count(DISTINCT member_id) AS members, CAST(sum(events) AS BIGINT) AS events, count(*) FILTER (cart) AS cart_visits,
       count(*) FILTER (purchase) AS purchase_visits, CAST(sum(last - first) AS BIGINT) AS seconds
FROM visits GROUP BY bdate HAVING bdate >= DATE '2024-03-01' AND bdate < DATE '2024-03-16'

-- Stored action values that are not a known action as written, with the action they normalise to.
WITH c AS (SELECT action, count(*) AS n FROM app_logs GROUP BY action),
k AS (SELECT unnest(['view', 'click', 'search', 'add_to_cart', 'purchase', 'login', 'logout', 'share']) AS a)
SELECT action,
       CASE WHEN lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) IN (SELECT a FROM k)
            THEN lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) END AS canonical_action,
       n AS rows
FROM c WHERE action NOT IN (SELECT a FROM k) OR action IS NULL

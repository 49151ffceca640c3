-- Per project and author: entries, issues, requested responses, last entry time.
WITH e AS (
  SELECT DISTINCT r.res_id, r.status_id, r.ts, r.user_id, r.response_requested, s.project_id
  FROM resolutions r JOIN statuses s ON s.status_id = r.status_id
  WHERE r.user_id IS NOT NULL)
SELECT project_id, user_id, count(*) AS entries, count(DISTINCT status_id) AS issues,
       count(*) FILTER (WHERE response_requested = 1) AS requested, max(ts) AS last_ts
FROM e GROUP BY project_id, user_id

-- Per project, counts of state changes between consecutive entries (by res_id) of an issue.
WITH e AS (SELECT DISTINCT res_id, status_id, current_query_status FROM resolutions),
pairs AS (
  SELECT status_id,
         lag(res_id) OVER (PARTITION BY status_id ORDER BY res_id) AS previous_id,
         lag(current_query_status) OVER (PARTITION BY status_id ORDER BY res_id) AS from_status,
         current_query_status AS to_status
  FROM e)
SELECT s.project_id, p.from_status, p.to_status, count(*) AS transitions
FROM pairs p JOIN statuses s ON s.status_id = p.status_id
WHERE p.previous_id IS NOT NULL
GROUP BY s.project_id, p.from_status, p.to_status

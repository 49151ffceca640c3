-- Every project's backlog at the end of each day from the first history entry on.
WITH days AS (
  SELECT CAST(unnest(range(least(CAST(min(ts) AS date), CAST('{as_of}' AS date)), CAST('{as_of}' AS date) + 1, INTERVAL 1 DAY)) AS date) AS day
  FROM resolutions),
states AS (
  SELECT d.day, r.status_id,
    arg_max(coalesce(r.current_query_status, '') = 'OPEN', r.res_id) AS is_open,
    arg_max(r.response_requested, r.res_id) AS requested
  FROM days d JOIN resolutions r ON r.ts < d.day + INTERVAL 1 DAY
  GROUP BY d.day, r.status_id)
SELECT p.project_id, d.day, count(t.status_id) AS issues,
  count(*) FILTER (WHERE t.is_open) AS open,
  count(*) FILTER (WHERE t.is_open AND t.requested = 1) AS awaiting
FROM projects p CROSS JOIN days d
LEFT JOIN (SELECT s.project_id, x.* FROM states x JOIN statuses s ON s.status_id = x.status_id) t
  ON t.project_id = p.project_id AND t.day = d.day
GROUP BY p.project_id, d.day

-- Per project: issues, open, open and assigned, without history, awaiting a response.
WITH latest AS (
  SELECT DISTINCT r.status_id, r.res_id, r.current_query_status, r.response_requested
  FROM resolutions r
  JOIN (SELECT status_id, max(res_id) AS res_id FROM resolutions GROUP BY status_id) m
    ON r.status_id = m.status_id AND r.res_id = m.res_id),
per_issue AS (
  SELECT s.project_id,
         CAST(coalesce(s.query_status = 'OPEN', false) AS INTEGER) AS open,
         CAST(coalesce(s.query_status = 'OPEN' AND s.assigned_user_id IS NOT NULL, false) AS INTEGER) AS open_assigned,
         CAST(l.res_id IS NULL AS INTEGER) AS no_history,
         CAST(coalesce(l.current_query_status = 'OPEN' AND l.response_requested = 1, false) AS INTEGER) AS awaiting
  FROM statuses s LEFT JOIN latest l ON l.status_id = s.status_id)
SELECT p.project_id, count(i.project_id) AS issues, coalesce(sum(i.open), 0) AS open,
       coalesce(sum(i.open_assigned), 0) AS open_assigned, coalesce(sum(i.no_history), 0) AS no_history,
       coalesce(sum(i.awaiting), 0) AS awaiting
FROM projects p LEFT JOIN per_issue i ON i.project_id = p.project_id
GROUP BY p.project_id

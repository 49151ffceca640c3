-- Issues of enabled projects whose latest entry is exactly OPEN and requests a response.
WITH latest AS (
  SELECT DISTINCT r.res_id, r.status_id, r.ts, r.user_id, r.current_query_status, r.response_requested, r.comment
  FROM resolutions r
  JOIN (SELECT status_id, max(res_id) AS res_id FROM resolutions GROUP BY status_id) m
    ON r.status_id = m.status_id AND r.res_id = m.res_id)
SELECT l.status_id, s.project_id, l.res_id, l.ts, l.user_id, l.comment
FROM latest l JOIN statuses s ON s.status_id = l.status_id
WHERE s.project_id IN (SELECT project_id FROM projects WHERE enabled)
  AND l.current_query_status = 'OPEN' AND l.response_requested = 1

-- History entries of issues of enabled projects, each entry once.
SELECT DISTINCT res_id, status_id, ts, user_id, current_query_status, response_requested, response, comment
FROM resolutions
WHERE status_id IN (
  SELECT status_id FROM statuses WHERE project_id IN (SELECT project_id FROM projects WHERE enabled))

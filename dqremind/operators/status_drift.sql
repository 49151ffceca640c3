-- Issues whose own status differs exactly from their latest entry's state.
WITH latest AS (
  SELECT DISTINCT r.res_id, r.status_id, r.current_query_status
  FROM resolutions r
  JOIN (SELECT status_id, max(res_id) AS res_id FROM resolutions GROUP BY status_id) m
    ON r.status_id = m.status_id AND r.res_id = m.res_id)
SELECT s.status_id, s.project_id, s.query_status, l.current_query_status AS latest_status,
       l.res_id AS latest_res_id
FROM statuses s JOIN latest l ON l.status_id = s.status_id
WHERE s.query_status IS DISTINCT FROM l.current_query_status

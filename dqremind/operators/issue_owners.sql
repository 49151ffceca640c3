-- Assigned issues of enabled projects with their owner's roster entry in the same project.
WITH roster AS (
  SELECT m.project_id, m.username, u.user_id, u.email
  FROM project_members m JOIN user_accounts u ON u.username = m.username)
SELECT s.status_id, s.project_id, s.assigned_user_id, coalesce(s.query_status = 'OPEN', false) AS is_open,
       r.username, r.email
FROM statuses s
LEFT JOIN roster r ON r.project_id = s.project_id AND r.user_id = s.assigned_user_id
WHERE s.project_id IN (SELECT project_id FROM projects WHERE enabled) AND s.assigned_user_id IS NOT NULL

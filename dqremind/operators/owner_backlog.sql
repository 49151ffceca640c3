-- Open assigned issues of enabled projects grouped by owner.
WITH roster AS (
  SELECT m.project_id, m.username, u.user_id, u.email
  FROM project_members m JOIN user_accounts u ON u.username = m.username)
SELECT s.project_id, s.assigned_user_id, any_value(r.username) AS username, any_value(r.email) AS email,
       list_sort(list(s.status_id)) AS status_ids, CAST(count(*) AS INTEGER) AS n_open
FROM statuses s
LEFT JOIN roster r ON r.project_id = s.project_id AND r.user_id = s.assigned_user_id
WHERE s.project_id IN (SELECT project_id FROM projects WHERE enabled)
  AND s.assigned_user_id IS NOT NULL AND s.query_status = 'OPEN'
GROUP BY s.project_id, s.assigned_user_id

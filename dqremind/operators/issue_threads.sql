-- Every issue with its owner's name and its whole history, entries in order of their ids.
WITH entries AS (
  SELECT r.status_id, list({'res_id': r.res_id, 'ts': r.ts, 'author': u.username, 'current_query_status': r.current_query_status,
    'response_requested': r.response_requested, 'response': r.response, 'comment': r.comment} ORDER BY r.res_id) AS entries
  FROM (SELECT DISTINCT * FROM resolutions) r LEFT JOIN user_accounts u ON u.user_id = r.user_id
  GROUP BY r.status_id)
SELECT s.status_id, s.project_id, p.title, s.record, s.field_name, s.event_id, s.instance, s.query_status,
  u.username AS owner, coalesce(e.entries, []) AS entries
FROM statuses s
LEFT JOIN projects p ON p.project_id = s.project_id
LEFT JOIN user_accounts u ON u.user_id = s.assigned_user_id
LEFT JOIN entries e ON e.status_id = s.status_id

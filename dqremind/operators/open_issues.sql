-- Issues of enabled projects whose own status is exactly OPEN.
SELECT status_id, project_id, record, field_name, event_id, instance, assigned_user_id, query_status,
       true AS is_open
FROM statuses
WHERE project_id IN (SELECT project_id FROM projects WHERE enabled) AND query_status = 'OPEN'

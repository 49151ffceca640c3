-- Issues of enabled projects, open by their own status (exact match).
SELECT status_id, project_id, record, field_name, event_id, instance, assigned_user_id, query_status,
       coalesce(query_status = 'OPEN', false) AS is_open
FROM statuses
WHERE project_id IN (SELECT project_id FROM projects WHERE enabled)

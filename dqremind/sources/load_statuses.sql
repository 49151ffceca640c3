-- One row per issue id whose complete rows all agree; repeats collapse.
WITH good AS (SELECT DISTINCT * FROM statuses WHERE status_id IS NOT NULL AND project_id IS NOT NULL)
SELECT status_id, project_id, record, field_name, event_id, instance, assigned_user_id, query_status FROM good
WHERE status_id IN (SELECT status_id FROM good GROUP BY status_id HAVING count(*) = 1)

-- Settings rows holding one JSON object; a project with differing readable rows is dropped.
WITH good AS (
  SELECT DISTINCT project_id, settings FROM project_settings
  WHERE project_id IS NOT NULL AND settings IS NOT NULL AND json_valid(settings)
    AND json_type(settings) = 'OBJECT')
SELECT project_id, settings FROM good
WHERE project_id IN (SELECT project_id FROM good GROUP BY project_id HAVING count(*) = 1)

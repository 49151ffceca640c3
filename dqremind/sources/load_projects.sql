-- One row per project id whose complete rows all agree; repeats collapse.
WITH good AS (SELECT DISTINCT * FROM projects WHERE project_id IS NOT NULL AND enabled IS NOT NULL)
SELECT project_id, title, enabled FROM good
WHERE project_id IN (SELECT project_id FROM good GROUP BY project_id HAVING count(*) = 1)

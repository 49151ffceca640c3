-- Highest history entry id per issue.
SELECT status_id, max(res_id) AS res_id FROM resolutions GROUP BY status_id

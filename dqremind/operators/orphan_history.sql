-- History entries whose issue is missing, each entry once.
SELECT DISTINCT res_id, status_id, ts, user_id, current_query_status, response_requested, response, comment
FROM resolutions
WHERE status_id NOT IN (SELECT status_id FROM statuses)

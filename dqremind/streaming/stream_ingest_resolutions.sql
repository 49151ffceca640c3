-- Every distinct complete history row with both ids present, over all files.
SELECT DISTINCT res_id, status_id, ts, user_id, current_query_status, response_requested, response, comment
FROM resolutions
WHERE res_id IS NOT NULL AND status_id IS NOT NULL

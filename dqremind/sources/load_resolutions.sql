-- One row per entry id whose usable rows all agree; repeats collapse.
WITH good AS (
  SELECT DISTINCT * FROM resolutions
  WHERE res_id IS NOT NULL AND status_id IS NOT NULL AND response_requested IN (0, 1))
SELECT res_id, status_id, ts, user_id, current_query_status, response_requested, response, comment FROM good
WHERE res_id IN (SELECT res_id FROM good GROUP BY res_id HAVING count(*) = 1)

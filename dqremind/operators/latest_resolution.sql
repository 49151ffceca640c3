-- Each issue's whole latest entry: the row with the highest res_id.
SELECT DISTINCT r.res_id, r.status_id, r.ts, r.user_id, r.current_query_status, r.response_requested,
       r.response, r.comment
FROM resolutions r
JOIN (SELECT status_id, max(res_id) AS res_id FROM resolutions GROUP BY status_id) m
  ON r.status_id = m.status_id AND r.res_id = m.res_id

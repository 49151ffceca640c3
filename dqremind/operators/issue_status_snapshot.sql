-- Each issue's own state beside its latest entry's state.
WITH latest AS (
  SELECT DISTINCT r.res_id, r.status_id, r.ts, r.user_id, r.current_query_status, r.response_requested
  FROM resolutions r
  JOIN (SELECT status_id, max(res_id) AS res_id FROM resolutions GROUP BY status_id) m
    ON r.status_id = m.status_id AND r.res_id = m.res_id)
SELECT s.status_id, s.project_id, s.query_status,
       coalesce(s.query_status = 'OPEN', false) AS header_open,
       l.res_id AS latest_res_id, l.current_query_status AS latest_status, l.ts AS latest_ts,
       l.user_id AS latest_user_id,
       coalesce(l.res_id IS NOT NULL AND l.current_query_status = 'OPEN' AND l.response_requested = 1, false) AS awaiting,
       coalesce(l.res_id IS NOT NULL
                AND coalesce(s.query_status = 'OPEN', false) <> coalesce(l.current_query_status = 'OPEN', false),
                false) AS disagree
FROM statuses s LEFT JOIN latest l ON l.status_id = s.status_id

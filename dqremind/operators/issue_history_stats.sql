-- Per issue with history: entries, authors, first and last ids and times, first close, reopening.
WITH e AS (
  SELECT DISTINCT res_id, status_id, ts, user_id, current_query_status FROM resolutions),
firsts AS (
  SELECT status_id, min(res_id) FILTER (WHERE current_query_status = 'CLOSED') AS first_closed_id,
         max(res_id) FILTER (WHERE current_query_status = 'OPEN') AS last_open_id
  FROM e GROUP BY status_id)
SELECT e.status_id, count(*) AS entries, count(DISTINCT e.user_id) AS authors,
       min(e.res_id) AS first_res_id, max(e.res_id) AS last_res_id, min(e.ts) AS first_ts, max(e.ts) AS last_ts,
       max(CASE WHEN e.res_id = f.first_closed_id THEN e.ts END) AS closed_ts,
       coalesce(any_value(f.last_open_id) > any_value(f.first_closed_id), false) AS reopened
FROM e JOIN firsts f ON f.status_id = e.status_id
GROUP BY e.status_id

-- How long requests for a response wait for the issue's next entry, per project.
WITH entries AS (
  SELECT status_id, res_id, ts, current_query_status = 'OPEN' AND response_requested = 1 AS request,
    lead(res_id) OVER (PARTITION BY status_id ORDER BY res_id) AS next_id,
    lead(ts) OVER (PARTITION BY status_id ORDER BY res_id) AS next_ts
  FROM (SELECT DISTINCT * FROM resolutions)),
requests AS (
  SELECT s.project_id, e.next_id,
    CASE WHEN next_ts >= ts THEN (epoch_us(next_ts) - epoch_us(ts)) / 86400000000.0 END AS wait
  FROM entries e JOIN statuses s ON s.status_id = e.status_id WHERE e.request)
SELECT project_id, count(*) AS requests, count(next_id) AS answered, count(wait) AS timed,
  quantile_disc(wait, 0.5) AS p50_days, quantile_disc(wait, 0.9) AS p90_days
FROM requests GROUP BY project_id

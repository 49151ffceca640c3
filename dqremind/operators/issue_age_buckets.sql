-- Issues awaiting a response per project, by the age of their latest entry.
WITH waiting AS (
  SELECT DISTINCT r.status_id, r.ts
  FROM resolutions r
  JOIN (SELECT status_id, max(res_id) AS res_id FROM resolutions GROUP BY status_id) m
    ON r.status_id = m.status_id AND r.res_id = m.res_id
  WHERE r.current_query_status = 'OPEN' AND r.response_requested = 1),
aged AS (
  SELECT s.project_id, w.status_id,
    CAST(date_trunc('minute', TIMESTAMP '{as_of}') > date_trunc('minute', w.ts + INTERVAL 3 DAY) AS int)
    + CAST(date_trunc('minute', TIMESTAMP '{as_of}') > date_trunc('minute', w.ts + INTERVAL 7 DAY) AS int)
    + CAST(date_trunc('minute', TIMESTAMP '{as_of}') > date_trunc('minute', w.ts + INTERVAL 30 DAY) AS int) AS bounds_passed
  FROM waiting w JOIN statuses s ON s.status_id = w.status_id)
SELECT p.project_id,
  count(*) FILTER (WHERE bounds_passed = 0) AS days_0_3,
  count(*) FILTER (WHERE bounds_passed = 1) AS days_4_7,
  count(*) FILTER (WHERE bounds_passed = 2) AS days_8_30,
  count(*) FILTER (WHERE bounds_passed = 3) AS days_over_30,
  count(*) FILTER (WHERE a.status_id IS NOT NULL AND bounds_passed IS NULL) AS no_time
FROM projects p LEFT JOIN aged a ON a.project_id = p.project_id
GROUP BY p.project_id

-- Per logged send: issues awaiting a response then, and those with a new entry within seven days.
WITH sends AS (
  SELECT DISTINCT as_of, project_id, kind, rule_id FROM send_log
  WHERE as_of + INTERVAL 7 DAY <= TIMESTAMP '{as_of}'),
moments AS (SELECT DISTINCT as_of, project_id FROM sends),
states AS (
  SELECT m.as_of, m.project_id, s.status_id, any_value(s.assigned_user_id) AS owner,
    arg_max(coalesce(r.current_query_status, '') = 'OPEN' AND r.response_requested = 1, r.res_id)
      FILTER (WHERE r.ts <= m.as_of) AS waits,
    coalesce(bool_or(r.ts > m.as_of AND r.ts <= m.as_of + INTERVAL 7 DAY), false) AS answered
  FROM moments m JOIN statuses s ON s.project_id = m.project_id JOIN resolutions r ON r.status_id = s.status_id
  GROUP BY m.as_of, m.project_id, s.status_id)
SELECT as_of, project_id, kind, rule_id, awaiting, answered,
  CASE WHEN awaiting > 0 THEN answered / awaiting END AS share
FROM (
  SELECT x.as_of, x.project_id, x.kind, x.rule_id, count(t.status_id) AS awaiting,
    count(*) FILTER (WHERE t.answered) AS answered
  FROM sends x LEFT JOIN states t
    ON t.as_of = x.as_of AND t.project_id = x.project_id AND t.waits AND (x.kind <> 'owner' OR t.owner IS NOT NULL)
  GROUP BY x.as_of, x.project_id, x.kind, x.rule_id)

-- builds on: awaiting_response, project_issues, project_roster, normalize_group_rules, scope_to_audience, scope_to_project
-- Per issue awaiting a response: the sends about it since its latest entry, judged by today's rules.
WITH sends AS (SELECT DISTINCT as_of, project_id, kind, rule_id FROM send_log),
pairs AS (SELECT DISTINCT project_id, rule_id, status_id FROM (SELECT * FROM scope_to_audience UNION ALL SELECT * FROM scope_to_project)),
by_group AS (
  SELECT a.status_id, count(*) AS n, max(s.as_of) AS last
  FROM awaiting_response a
  JOIN pairs p ON p.status_id = a.status_id
  JOIN normalize_group_rules g ON g.project_id = p.project_id AND g.rule_id = p.rule_id
  JOIN sends s ON s.project_id = p.project_id AND s.kind = 'group' AND s.rule_id = p.rule_id AND s.as_of > a.ts
  WHERE date_trunc('minute', s.as_of) > date_trunc('minute', a.ts + to_days(g.days))
  GROUP BY a.status_id),
by_owner AS (
  SELECT a.status_id, count(*) AS n, max(s.as_of) AS last
  FROM awaiting_response a
  JOIN project_issues i ON i.status_id = a.status_id AND i.query_status = 'OPEN'
  JOIN sends s ON s.project_id = a.project_id AND s.kind = 'owner' AND s.rule_id = -1 AND s.as_of > a.ts
  WHERE EXISTS (SELECT 1 FROM project_roster r
                WHERE r.project_id = i.project_id AND r.user_id = i.assigned_user_id AND r.email <> '')
  GROUP BY a.status_id)
SELECT a.status_id, a.project_id, a.ts, coalesce(g.n, 0) AS group_sends, coalesce(o.n, 0) AS owner_sends,
  greatest(g.last, o.last) AS last_reminder
FROM awaiting_response a
LEFT JOIN by_group g ON g.status_id = a.status_id
LEFT JOIN by_owner o ON o.status_id = a.status_id

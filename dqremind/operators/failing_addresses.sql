-- builds on: project_roster
-- Accounts whose address bounced last, the bounces since it last worked, and what depends on the account.
WITH judged AS (
  SELECT DISTINCT report_id, as_of, recipient, lower(result) AS result, detail FROM delivery_reports
  WHERE lower(result) IN ('accepted', 'bounced') AND recipient <> ''),
worked AS (SELECT recipient, max(report_id) FILTER (WHERE result = 'accepted') AS last_ok FROM judged GROUP BY recipient),
failing AS (
  SELECT j.recipient, count(*) AS bounces, arg_min(j.as_of, j.report_id) AS since, max(j.report_id) AS last_bounce
  FROM judged j JOIN worked w USING (recipient)
  WHERE j.report_id > coalesce(w.last_ok, -9223372036854775807) GROUP BY j.recipient),
seats AS (SELECT DISTINCT r.project_id, r.user_id FROM project_roster r JOIN projects p USING (project_id) WHERE p.enabled)
SELECT a.user_id, a.username, a.email, f.bounces, f.since,
  (SELECT j.detail FROM judged j WHERE j.report_id = f.last_bounce) AS detail,
  (SELECT count(*) FROM seats t WHERE t.user_id = a.user_id) AS projects,
  (SELECT count(*) FROM seats t JOIN statuses s ON s.project_id = t.project_id AND s.assigned_user_id = t.user_id
   WHERE t.user_id = a.user_id AND s.query_status = 'OPEN') AS open_issues
FROM user_accounts a JOIN failing f ON f.recipient = a.email

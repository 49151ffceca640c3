-- Per send, logged or reported: its recipients by their last reported result, and the state that follows.
WITH sends AS (
  SELECT as_of, project_id, kind, rule_id, true AS logged FROM send_log
  UNION ALL
  SELECT as_of, project_id, kind, rule_id, false FROM delivery_reports),
ranked AS (
  SELECT *, lower(result) AS outcome,
    row_number() OVER (PARTITION BY as_of, project_id, kind, rule_id, recipient ORDER BY report_id DESC) AS place
  FROM delivery_reports WHERE recipient IS NOT NULL),
counts AS (
  SELECT s.as_of, s.project_id, s.kind, s.rule_id, s.logged, count(r.recipient) AS recipients,
    count(*) FILTER (WHERE r.outcome = 'accepted') AS accepted, count(*) FILTER (WHERE r.outcome = 'bounced') AS bounced
  FROM (SELECT as_of, project_id, kind, rule_id, bool_or(logged) AS logged FROM sends GROUP BY ALL) s
  LEFT JOIN (SELECT * FROM ranked WHERE place = 1) r
    ON r.as_of = s.as_of AND r.project_id = s.project_id AND r.kind = s.kind AND r.rule_id = s.rule_id
  GROUP BY s.as_of, s.project_id, s.kind, s.rule_id, s.logged)
SELECT as_of, project_id, kind, rule_id, logged, recipients, accepted, bounced,
  recipients - accepted - bounced AS pending,
  CASE WHEN recipients = 0 THEN 'no_report' WHEN accepted > 0 THEN 'reached'
       WHEN recipients > bounced THEN 'pending' ELSE 'failed' END AS state
FROM counts

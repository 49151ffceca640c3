-- builds on: scope_to_audience, scope_to_project, due_group_rules, normalize_group_rules
-- Scope pairs of due rules whose latest entry, plus the grace days, is older than the run to the minute.
-- Day counts are held inside +-1000000 days so that the date arithmetic cannot overflow.
SELECT p.project_id, p.rule_id, p.status_id, p.ts
FROM (SELECT * FROM scope_to_audience UNION ALL SELECT * FROM scope_to_project) p
JOIN normalize_group_rules n ON n.project_id = p.project_id AND n.rule_id = p.rule_id
WHERE (p.project_id, p.rule_id) IN (SELECT project_id, rule_id FROM due_group_rules)
  AND p.ts IS NOT NULL
  AND date_trunc('minute', TIMESTAMP '{as_of}')
      > date_trunc('minute', p.ts + to_days(least(greatest(n.days, -1000000), 1000000)))

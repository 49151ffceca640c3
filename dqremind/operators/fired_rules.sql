-- builds on: overdue_issues, due_group_rules, valid_group_rules, rule_audience
-- Due rules with at least one overdue issue and someone in their audience, with their match count.
SELECT d.project_id, d.rule_id, count(*) AS n_matches, v.details
FROM due_group_rules d
JOIN valid_group_rules v ON v.project_id = d.project_id AND v.rule_id = d.rule_id
JOIN overdue_issues o ON o.project_id = d.project_id AND o.rule_id = d.rule_id
WHERE (d.project_id, d.rule_id) IN (SELECT project_id, rule_id FROM rule_audience)
GROUP BY d.project_id, d.rule_id, v.details

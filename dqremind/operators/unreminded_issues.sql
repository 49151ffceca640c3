-- builds on: project_issues, awaiting_response, project_roster, normalize_owner_rules, valid_group_rules, deliverable_recipients, scope_to_audience, scope_to_project
-- Open or awaiting issues that neither the owner rule nor any group rule can reach, with the first gap of each.
WITH able AS (
  SELECT v.project_id, v.rule_id FROM valid_group_rules v
  WHERE EXISTS (SELECT 1 FROM deliverable_recipients d WHERE d.project_id = v.project_id AND d.rule_id = v.rule_id)),
scoped AS (
  SELECT status_id FROM (SELECT * FROM scope_to_audience UNION ALL SELECT * FROM scope_to_project) JOIN able USING (project_id, rule_id)),
gaps AS (
  SELECT i.status_id, i.project_id,
    CASE WHEN NOT i.is_open THEN 'not_open'
         WHEN i.assigned_user_id IS NULL THEN 'no_owner'
         WHEN r.user_id IS NULL THEN 'not_member'
         WHEN coalesce(r.email, '') = '' THEN 'no_email'
         WHEN i.project_id NOT IN (SELECT project_id FROM normalize_owner_rules WHERE enabled) THEN 'rule_off' END AS owner_gap,
    CASE WHEN a.ts IS NULL THEN 'not_awaiting'
         WHEN i.project_id NOT IN (SELECT project_id FROM able) THEN 'no_rule'
         WHEN i.status_id NOT IN (SELECT status_id FROM scoped) THEN 'out_of_scope' END AS group_gap
  FROM project_issues i
  LEFT JOIN awaiting_response a ON a.status_id = i.status_id
  LEFT JOIN (SELECT project_id, user_id, max(email) AS email FROM project_roster GROUP BY ALL) r ON r.project_id = i.project_id AND r.user_id = i.assigned_user_id
  WHERE i.is_open OR a.status_id IS NOT NULL)
SELECT * FROM gaps WHERE owner_gap IS NOT NULL AND group_gap IS NOT NULL

-- builds on: normalize_group_rules, expand_access_groups, project_roster
WITH listed AS (SELECT DISTINCT project_id, rule_id, unnest(usernames) AS username FROM normalize_group_rules),
audience AS (
  SELECT * FROM listed UNION SELECT project_id, rule_id, username FROM expand_access_groups WHERE username NOT IN ('', '0')),
reached AS (
  SELECT a.project_id, a.rule_id, count(DISTINCT a.username) AS audience, count(DISTINCT r.username) AS on_roster,
    count(DISTINCT CASE WHEN r.email <> '' THEN r.username END) AS mailable
  FROM audience a LEFT JOIN project_roster r ON r.project_id = a.project_id AND r.username = a.username
  GROUP BY a.project_id, a.rule_id),
unknown AS (
  SELECT project_id, rule_id, list_sort(list(username)) AS names
  FROM listed WHERE username NOT IN (SELECT username FROM user_accounts WHERE username IS NOT NULL)
  GROUP BY project_id, rule_id)
SELECT g.project_id, g.rule_id, coalesce(audience, 0) AS audience, coalesce(on_roster, 0) AS on_roster,
  coalesce(mailable, 0) AS mailable, coalesce(names, []) AS unknown_names
FROM normalize_group_rules g
LEFT JOIN reached r ON r.project_id = g.project_id AND r.rule_id = g.rule_id
LEFT JOIN unknown u ON u.project_id = g.project_id AND u.rule_id = g.rule_id

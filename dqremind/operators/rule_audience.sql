-- builds on: normalize_group_rules
-- Everyone a complete rule of an enabled project addresses: listed users and group members.
WITH valid AS (
  SELECT * FROM normalize_group_rules
  WHERE project_id IN (SELECT project_id FROM projects WHERE enabled)
    AND condition IS NOT NULL AND frequency IS NOT NULL
    AND (len(usernames) > 0 OR len(group_ids) > 0)),
listed AS (
  SELECT project_id, rule_id, unnest(usernames) AS username FROM valid),
grouped AS (
  SELECT v.project_id, v.rule_id, g.username
  FROM (SELECT project_id, rule_id, unnest(group_ids) AS group_id FROM valid) v
  JOIN group_members g ON g.group_id = v.group_id)
SELECT DISTINCT project_id, rule_id, username
FROM (SELECT * FROM listed UNION ALL SELECT * FROM grouped)
WHERE username IS NOT NULL AND username NOT IN ('', '0')

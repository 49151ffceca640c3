-- builds on: normalize_group_rules
-- The usernames of the members of every access group a group rule lists.
SELECT DISTINCT r.project_id, r.rule_id, g.username
FROM (SELECT project_id, rule_id, unnest(group_ids) AS group_id FROM normalize_group_rules) r
JOIN group_members g ON g.group_id = r.group_id
WHERE g.username IS NOT NULL

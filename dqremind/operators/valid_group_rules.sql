-- builds on: normalize_group_rules
-- Complete group rules of enabled projects: a condition, a frequency and some user or group.
SELECT project_id, rule_id, condition, frequency, days, details
FROM normalize_group_rules
WHERE project_id IN (SELECT project_id FROM projects WHERE enabled)
  AND condition IS NOT NULL AND frequency IS NOT NULL
  AND (len(usernames) > 0 OR len(group_ids) > 0)

-- Distinct complete stamps of a known kind with a fitting rule id.
SELECT DISTINCT as_of, project_id, kind, rule_id, sent FROM send_log
WHERE as_of IS NOT NULL AND project_id IS NOT NULL AND kind IS NOT NULL AND rule_id IS NOT NULL
  AND sent IS NOT NULL
  AND ((kind = 'owner' AND rule_id = -1) OR (kind = 'group' AND rule_id >= 0))

-- builds on: awaiting_response, valid_group_rules, project_roster
-- Condition-2 pairs: a rule and an awaiting issue of its project whose latest author is on the roster.
SELECT v.project_id, v.rule_id, a.status_id, a.res_id, a.ts, a.user_id
FROM valid_group_rules v
JOIN awaiting_response a ON a.project_id = v.project_id
WHERE v.condition = 2
  AND EXISTS (SELECT 1 FROM project_roster r WHERE r.project_id = v.project_id AND r.user_id = a.user_id)

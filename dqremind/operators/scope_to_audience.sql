-- builds on: awaiting_response, valid_group_rules, member_audience
-- Condition-1 pairs: a rule and an awaiting issue of its project whose latest author is in its audience.
SELECT v.project_id, v.rule_id, a.status_id, a.res_id, a.ts, a.user_id
FROM valid_group_rules v
JOIN awaiting_response a ON a.project_id = v.project_id
WHERE v.condition = 1
  AND EXISTS (SELECT 1 FROM member_audience m
              WHERE m.project_id = v.project_id AND m.rule_id = v.rule_id AND m.user_id = a.user_id)

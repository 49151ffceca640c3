-- builds on: normalize_owner_rules, normalize_group_rules
-- Every rule's last send: the latest logged send before the run, else the rule's own stamp.
WITH logged AS (
  SELECT project_id, kind, rule_id, max(sent) AS logged
  FROM send_log
  WHERE as_of < TIMESTAMP '{as_of}'
  GROUP BY project_id, kind, rule_id),
rules AS (
  SELECT project_id, 'owner' AS kind, -1 AS rule_id, sent FROM normalize_owner_rules
  UNION ALL
  SELECT project_id, 'group' AS kind, rule_id, sent FROM normalize_group_rules)
SELECT r.project_id, r.kind, CAST(r.rule_id AS INTEGER) AS rule_id, coalesce(l.logged, r.sent) AS sent,
       l.logged IS NOT NULL AS from_log
FROM rules r
LEFT JOIN logged l ON l.project_id = r.project_id AND l.kind = r.kind AND l.rule_id = r.rule_id

-- builds on: rule_last_sent, delivery_outcomes, normalize_owner_rules, normalize_group_rules
-- Every rule's last send before and after the sends that reached nobody are taken back.
WITH logged AS (
  SELECT l.*, o.state = 'failed' AS is_failed
  FROM (SELECT DISTINCT * FROM send_log WHERE as_of < TIMESTAMP '{as_of}') l
  JOIN delivery_outcomes o USING (as_of, project_id, kind, rule_id)),
stored AS (
  SELECT project_id, 'owner' AS kind, -1 AS rule_id, sent FROM normalize_owner_rules
  UNION ALL SELECT project_id, 'group', rule_id, sent FROM normalize_group_rules)
SELECT r.project_id, r.kind, r.rule_id, r.sent AS old_sent,
  (SELECT count(*) FROM logged l WHERE l.is_failed AND l.project_id = r.project_id AND l.kind = r.kind AND l.rule_id = r.rule_id) AS failed,
  coalesce(
    (SELECT max(l.sent) FROM logged l
     WHERE NOT l.is_failed AND l.project_id = r.project_id AND l.kind = r.kind AND l.rule_id = r.rule_id),
    CASE WHEN NOT EXISTS (SELECT 1 FROM logged l WHERE l.is_failed AND l.project_id = r.project_id
                          AND l.kind = r.kind AND l.rule_id = r.rule_id AND l.sent <= s.sent) THEN s.sent END) AS new_sent
FROM rule_last_sent r JOIN stored s USING (project_id, kind, rule_id)

-- builds on: valid_group_rules, rule_last_sent
-- Valid group rules never sent, or whose interval has passed when both are cut to the minute.
-- Day counts are held inside +-1000000 days so that the date arithmetic cannot overflow.
SELECT v.project_id, v.rule_id, l.sent
FROM valid_group_rules v
LEFT JOIN rule_last_sent l ON l.project_id = v.project_id AND l.rule_id = v.rule_id AND l.kind = 'group'
WHERE l.sent IS NULL
   OR date_trunc('minute', TIMESTAMP '{as_of}')
      >= date_trunc('minute', l.sent + to_days(least(greatest(v.frequency, -1000000), 1000000)))

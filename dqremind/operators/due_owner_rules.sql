-- builds on: normalize_owner_rules, rule_last_sent
-- Switched-on owner rules of enabled projects whose slot (last send plus the interval, cut to the
-- hour) is not after the sending hour of the run's date; rules never sent are always due.
-- Day counts are held inside +-1000000 days so that the date arithmetic cannot overflow.
WITH slotted AS (
  SELECT o.project_id, o.frequency, o.hour, l.sent,
         date_trunc('hour', l.sent + to_days(least(greatest(o.frequency, -1000000), 1000000))) AS slot
  FROM normalize_owner_rules o
  LEFT JOIN rule_last_sent l ON l.project_id = o.project_id AND l.kind = 'owner'
  WHERE o.enabled AND o.project_id IN (SELECT project_id FROM projects WHERE enabled))
SELECT project_id, frequency, hour, sent, slot
FROM slotted
WHERE sent IS NULL
   OR slot <= CAST(CAST(TIMESTAMP '{as_of}' AS DATE) AS TIMESTAMP) + to_hours(hour)

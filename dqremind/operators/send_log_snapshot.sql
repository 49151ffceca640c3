-- One row per rule with log rows before the run: last run time and last send.
SELECT project_id, kind, rule_id, max(as_of) AS last_as_of, max(sent) AS sent
FROM send_log
WHERE as_of < TIMESTAMP '{as_of}'
GROUP BY project_id, kind, rule_id

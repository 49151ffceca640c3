-- One row per rule in the log: its latest run time and latest send.
SELECT project_id, kind, rule_id, max(as_of) AS last_as_of, max(sent) AS sent
FROM send_log
GROUP BY project_id, kind, rule_id

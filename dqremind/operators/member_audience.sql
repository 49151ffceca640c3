-- builds on: rule_audience, project_roster
-- Audience members on the roster of the rule's project, with user id and address.
SELECT a.project_id, a.rule_id, a.username, r.user_id, r.email
FROM rule_audience a
JOIN project_roster r ON r.project_id = a.project_id AND r.username = a.username

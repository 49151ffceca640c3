-- builds on: member_audience
-- Audience members on the roster whose address is neither null nor empty; blanks still count.
SELECT project_id, rule_id, username, user_id, email
FROM member_audience
WHERE email IS NOT NULL AND email <> ''

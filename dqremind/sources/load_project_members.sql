-- Distinct complete memberships, usernames as stored.
SELECT DISTINCT project_id, username FROM project_members WHERE project_id IS NOT NULL AND username IS NOT NULL

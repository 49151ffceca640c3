-- Distinct complete access-group memberships, usernames as stored.
SELECT DISTINCT group_id, username FROM group_members WHERE group_id IS NOT NULL AND username IS NOT NULL

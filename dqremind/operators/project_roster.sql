-- Memberships whose username equals an account's exactly, with the account's id and address.
SELECT m.project_id, m.username, u.user_id, u.email
FROM project_members m JOIN user_accounts u ON u.username = m.username

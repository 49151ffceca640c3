-- One row per account id whose rows agree and whose username no other account holds.
WITH good AS (SELECT DISTINCT * FROM user_accounts WHERE user_id IS NOT NULL AND username IS NOT NULL),
single AS (SELECT * FROM good WHERE user_id IN (SELECT user_id FROM good GROUP BY user_id HAVING count(*) = 1))
SELECT user_id, username, email FROM single
WHERE username IN (SELECT username FROM single GROUP BY username HAVING count(*) = 1)

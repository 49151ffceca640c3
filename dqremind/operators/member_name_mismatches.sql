-- Memberships matching no account exactly, with accounts equal after trimming and lower-casing.
WITH unmatched AS (
  SELECT DISTINCT project_id, username FROM project_members
  WHERE username NOT IN (SELECT username FROM user_accounts WHERE username IS NOT NULL)),
cands AS (
  SELECT x.project_id, x.username, u.user_id
  FROM unmatched x
  LEFT JOIN user_accounts u
    ON lower(regexp_replace(u.username, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(x.username, '^\s+|\s+$', '', 'g')))
SELECT project_id, username,
       CASE WHEN count(user_id) > 0 THEN 'near_match' ELSE 'unknown' END AS reason,
       coalesce(list_sort(list(DISTINCT user_id) FILTER (WHERE user_id IS NOT NULL)), []) AS candidates
FROM cands GROUP BY project_id, username

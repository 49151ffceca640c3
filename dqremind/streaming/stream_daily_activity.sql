-- History entries and issues per project and calendar day of the entry's ts.
SELECT s.project_id, CAST(r.ts AS DATE) AS day,
       count(DISTINCT r.res_id) AS entries, count(DISTINCT r.status_id) AS issues
FROM resolutions r
JOIN statuses s ON s.status_id = r.status_id
WHERE r.ts IS NOT NULL
GROUP BY s.project_id, CAST(r.ts AS DATE)

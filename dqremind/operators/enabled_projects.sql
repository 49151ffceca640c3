-- Projects whose reminder module is on, titles as stored.
SELECT project_id, title FROM projects WHERE enabled

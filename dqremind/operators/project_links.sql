-- Each enabled project's open-issue URL and an HTML anchor with its escaped title.
WITH links AS (
  SELECT project_id, title,
         replace('{url_template}', '{pid}', CAST(project_id AS VARCHAR)) AS url
  FROM projects WHERE enabled)
SELECT project_id, url,
       '<a href="'
       || replace(replace(replace(replace(replace(url, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#39;')
       || '">'
       || replace(replace(replace(replace(replace(coalesce(title, ''), '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#39;')
       || '</a>' AS anchor
FROM links

-- One group rule per position of the settings' frequency list; values kept as text.
WITH doc AS (
  SELECT project_id, CAST(settings AS JSON) AS j
  FROM project_settings
  WHERE CASE WHEN json_valid(settings) THEN json_type(CAST(settings AS JSON)) = 'OBJECT' ELSE false END),
positions AS (
  SELECT project_id, j, CAST(unnest(range(CAST(json_array_length(j, '$.frequency') AS BIGINT))) AS INTEGER) AS rule_id
  FROM doc
  WHERE json_type(j, '$.frequency') = 'ARRAY'),
items AS (
  SELECT project_id, rule_id,
         CASE WHEN json_type(j, '$.user') = 'ARRAY' THEN json_extract(j, '$.user[' || rule_id || ']') END AS user_item,
         CASE WHEN json_type(j, '$.dag') = 'ARRAY' THEN json_extract(j, '$.dag[' || rule_id || ']') END AS dag_item,
         CASE WHEN json_type(j, '$.days') = 'ARRAY' THEN json_extract(j, '$.days[' || rule_id || ']') END AS days_item,
         json_extract(j, '$.frequency[' || rule_id || ']') AS frequency_item,
         CASE WHEN json_type(j, '$.condition') = 'ARRAY' THEN json_extract(j, '$.condition[' || rule_id || ']') END AS condition_item,
         CASE WHEN json_type(j, '$.details') = 'ARRAY' THEN json_extract(j, '$.details[' || rule_id || ']') END AS details_item,
         CASE WHEN json_type(j, '$.sent') = 'ARRAY' THEN json_extract(j, '$.sent[' || rule_id || ']') END AS sent_item
  FROM positions)
SELECT project_id, rule_id,
       CASE WHEN json_type(user_item) = 'ARRAY' THEN json_extract_string(user_item, '$[*]') END AS usernames,
       CASE WHEN json_type(dag_item) = 'ARRAY' THEN json_extract_string(dag_item, '$[*]') END AS group_ids,
       json_extract_string(days_item, '$') AS days,
       json_extract_string(frequency_item, '$') AS frequency,
       json_extract_string(condition_item, '$') AS condition,
       CASE WHEN json_type(details_item) = 'BOOLEAN' THEN CAST(json_extract_string(details_item, '$') AS BOOLEAN) END AS details,
       json_extract_string(sent_item, '$') AS sent
FROM items

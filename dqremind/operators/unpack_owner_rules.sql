-- One owner rule per settings row holding a JSON object; values kept as text.
WITH doc AS (
  SELECT project_id, CAST(settings AS JSON) AS j
  FROM project_settings
  WHERE CASE WHEN json_valid(settings) THEN json_type(CAST(settings AS JSON)) = 'OBJECT' ELSE false END),
typed AS (
  SELECT project_id, j,
         json_type(j, '$.self_send') AS send_type,
         json_type(j, '$.self_frequency') AS frequency_type,
         json_type(j, '$.self_hour') AS hour_type,
         json_type(j, '$.self_sent') AS sent_type
  FROM doc)
SELECT project_id,
       CASE WHEN send_type = 'BOOLEAN' THEN CAST(json_extract_string(j, '$.self_send') AS BOOLEAN)
            WHEN send_type = 'ARRAY' AND json_type(j, '$.self_send[0]') = 'BOOLEAN'
              THEN CAST(json_extract_string(j, '$.self_send[0]') AS BOOLEAN)
            ELSE false END AS switch,
       CASE WHEN frequency_type = 'ARRAY' THEN json_extract_string(j, '$.self_frequency[0]')
            ELSE json_extract_string(j, '$.self_frequency') END AS frequency,
       CASE WHEN hour_type = 'ARRAY' THEN json_extract_string(j, '$.self_hour[0]')
            ELSE json_extract_string(j, '$.self_hour') END AS hour,
       CASE WHEN sent_type = 'ARRAY' THEN json_extract_string(j, '$.self_sent[0]')
            ELSE json_extract_string(j, '$.self_sent') END AS sent
FROM typed

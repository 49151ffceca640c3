-- Typed group rules: cleaned audiences, lenient integers, coded condition, parsed last send.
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
  FROM positions),
unpacked AS (
SELECT project_id, rule_id,
       CASE WHEN json_type(user_item) = 'ARRAY' THEN json_extract_string(user_item, '$[*]') END AS usernames,
       CASE WHEN json_type(dag_item) = 'ARRAY' THEN json_extract_string(dag_item, '$[*]') END AS group_ids,
       json_extract_string(days_item, '$') AS days,
       json_extract_string(frequency_item, '$') AS frequency,
       json_extract_string(condition_item, '$') AS condition,
       CASE WHEN json_type(details_item) = 'BOOLEAN' THEN CAST(json_extract_string(details_item, '$') AS BOOLEAN) END AS details,
       json_extract_string(sent_item, '$') AS sent
FROM items)
SELECT project_id, rule_id,
       list_sort(list_distinct(list_filter(coalesce(usernames, []::VARCHAR[]),
                                           lambda u: u IS NOT NULL AND u NOT IN ('', '0')))) AS usernames,
       list_sort(list_distinct(list_filter(
         list_transform(list_filter(coalesce(group_ids, []::VARCHAR[]), lambda g: regexp_full_match(coalesce(g, ''), '[+-]?[0-9]+')),
                        lambda g: TRY_CAST(g AS BIGINT)),
         lambda g: g IS NOT NULL AND g <> 0))) AS group_ids,
       coalesce(CASE WHEN days IS NULL THEN NULL
              WHEN regexp_extract(days, '^\s*([+-]?[0-9]+)', 1) = '' THEN 0
              ELSE coalesce(TRY_CAST(regexp_extract(days, '^\s*([+-]?[0-9]+)', 1) AS INTEGER),
                            CASE WHEN regexp_extract(days, '^\s*([+-]?[0-9]+)', 1) LIKE '-%'
                                 THEN -2147483648 ELSE 2147483647 END) END, 0) AS days,
       CASE WHEN frequency IS NULL OR frequency IN ('', '0') THEN NULL
            ELSE CASE WHEN frequency IS NULL THEN NULL
              WHEN regexp_extract(frequency, '^\s*([+-]?[0-9]+)', 1) = '' THEN 0
              ELSE coalesce(TRY_CAST(regexp_extract(frequency, '^\s*([+-]?[0-9]+)', 1) AS INTEGER),
                            CASE WHEN regexp_extract(frequency, '^\s*([+-]?[0-9]+)', 1) LIKE '-%'
                                 THEN -2147483648 ELSE 2147483647 END) END END AS frequency,
       CASE WHEN condition IS NULL OR condition IN ('', '0') THEN NULL
            WHEN condition = '1' THEN 1 ELSE 2 END AS condition,
       coalesce(details, false) AS details,
       CASE WHEN regexp_full_match(coalesce(sent, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}(:[0-9]{2})?')
             AND CAST(substr(sent, 12, 2) AS INTEGER) < 24
             AND CAST(substr(sent, 15, 2) AS INTEGER) < 60
             AND (length(sent) = 16 OR CAST(substr(sent, 18, 2) AS INTEGER) < 60)
            THEN TRY_CAST(CASE WHEN length(sent) = 16 THEN sent || ':00' ELSE sent END AS TIMESTAMP)
       END AS sent
FROM unpacked

-- How many credits each person has in each role; unreadable role lists under the null role.
WITH c AS (
  SELECT DISTINCT principalId, nconst, characters FROM principals
  WHERE characters IS NOT NULL AND characters NOT IN ('\N', 'NULL', '')),
j AS (
  SELECT principalId, nconst, characters, json_valid(characters) AND json_type(TRY_CAST(characters AS JSON)) = 'ARRAY' AS listed FROM c),
r AS (
  SELECT principalId, nconst, CASE WHEN listed THEN json_extract_string(characters, '$[*]') END AS roles,
         listed AND len(list_filter(json_extract(characters, '$[*]'), lambda x: json_type(x) <> 'VARCHAR')) = 0 AS readable
  FROM j)
SELECT nconst AS personId, role, count(*) AS credits
FROM (SELECT DISTINCT principalId, nconst, unnest(CASE WHEN readable THEN roles ELSE [NULL] END) AS role FROM r) s
GROUP BY ALL

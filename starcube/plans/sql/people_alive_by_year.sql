-- People born, alive and died in each year, by comparing every year with every life.
WITH p AS (
  SELECT TRY_CAST(regexp_extract(birthYear, '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS b,
         TRY_CAST(regexp_extract(deathYear, '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS d
  FROM (SELECT DISTINCT * FROM persons) s),
lives AS (SELECT b, d, count(*) AS n FROM p WHERE b IS NOT NULL AND (d IS NULL OR d >= b) GROUP BY ALL),
years AS (SELECT CAST(unnest(range(min(b), greatest(max(b), max(d)) + 1)) AS INTEGER) AS year FROM lives)
SELECT year, CAST(coalesce(sum(n) FILTER (b = year), 0) AS BIGINT) AS born,
       CAST(coalesce(sum(n) FILTER (b <= year AND (d IS NULL OR d >= year)), 0) AS BIGINT) AS alive,
       CAST(coalesce(sum(n) FILTER (d = year), 0) AS BIGINT) AS died
FROM years CROSS JOIN lives GROUP BY year

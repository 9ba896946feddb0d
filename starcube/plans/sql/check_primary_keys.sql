-- Repeated keys and null-key rows of the star tables as built.
WITH dm AS (SELECT CASE WHEN tconst IN ('\N', 'NULL', '') THEN NULL ELSE tconst END AS movieId FROM movies),
fact AS (SELECT CASE WHEN tconst IN ('\N', 'NULL', '') THEN NULL ELSE tconst END AS movieId, TRY_CAST(regexp_extract(startYear, '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS dateKey FROM movies),
dg AS (SELECT genreId FROM genres),
yb AS (
  SELECT min(TRY_CAST(regexp_extract(startYear, '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER)) AS lo, max(TRY_CAST(regexp_extract(startYear, '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER)) AS hi FROM movies),
d AS (
  SELECT CAST(y AS INTEGER) AS year, CAST(y AS INTEGER) AS dateKey
  FROM (SELECT unnest(range(lo - 5, hi + 6)) AS y FROM yb WHERE lo IS NOT NULL) r),
dp AS (SELECT CASE WHEN nconst IN ('\N', 'NULL', '') THEN NULL ELSE nconst END AS personId FROM persons),
dpr AS (SELECT professionId FROM professions),
bmg AS (SELECT CASE WHEN tconst IN ('\N', 'NULL', '') THEN NULL ELSE tconst END AS movieId, genreId FROM movie_genres),
bmp AS (SELECT principalId, CASE WHEN tconst IN ('\N', 'NULL', '') THEN NULL ELSE tconst END AS movieId, CASE WHEN nconst IN ('\N', 'NULL', '') THEN NULL ELSE nconst END AS personId, professionId FROM principals),
bpp AS (SELECT CASE WHEN nconst IN ('\N', 'NULL', '') THEN NULL ELSE nconst END AS personId, professionId FROM name_professions),
pk AS (
  SELECT 'DimMovie' AS table_name, CAST(movieId AS VARCHAR) AS key_text, count(*) AS rows FROM dm GROUP BY movieId HAVING movieId IS NULL OR count(*) >= 2
  UNION ALL SELECT 'DimGenre' AS table_name, CAST(genreId AS VARCHAR) AS key_text, count(*) AS rows FROM dg GROUP BY genreId HAVING genreId IS NULL OR count(*) >= 2
  UNION ALL SELECT 'DimPerson' AS table_name, CAST(personId AS VARCHAR) AS key_text, count(*) AS rows FROM dp GROUP BY personId HAVING personId IS NULL OR count(*) >= 2
  UNION ALL SELECT 'DimProfession' AS table_name, CAST(professionId AS VARCHAR) AS key_text, count(*) AS rows FROM dpr GROUP BY professionId HAVING professionId IS NULL OR count(*) >= 2
  UNION ALL SELECT 'Bridge_MovieGenres' AS table_name, CASE WHEN movieId IS NULL OR genreId IS NULL THEN NULL ELSE CAST(movieId AS VARCHAR) || '|' || CAST(genreId AS VARCHAR) END AS key_text, count(*) AS rows FROM bmg GROUP BY 2 HAVING key_text IS NULL OR count(*) >= 2
  UNION ALL SELECT 'Bridge_MoviePrincipals' AS table_name, CAST(principalId AS VARCHAR) AS key_text, count(*) AS rows FROM bmp GROUP BY principalId HAVING principalId IS NULL OR count(*) >= 2
  UNION ALL SELECT 'Bridge_PrincipalProfessions' AS table_name, CASE WHEN personId IS NULL OR professionId IS NULL THEN NULL ELSE CAST(personId AS VARCHAR) || '|' || CAST(professionId AS VARCHAR) END AS key_text, count(*) AS rows FROM bpp GROUP BY 2 HAVING key_text IS NULL OR count(*) >= 2)
SELECT table_name, key_text, CAST(rows AS BIGINT) AS rows FROM pk

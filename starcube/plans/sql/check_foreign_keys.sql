-- Non-null references of the star tables with no parent row.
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
fk AS (
  SELECT 'Fact_MovieData' AS table_name, 'movieId' AS column_name, CAST(c.movieId AS VARCHAR) AS value, count(*) AS rows FROM fact c WHERE c.movieId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dm p WHERE p.movieId = c.movieId) GROUP BY c.movieId
  UNION ALL SELECT 'Fact_MovieData' AS table_name, 'dateKey' AS column_name, CAST(c.dateKey AS VARCHAR) AS value, count(*) AS rows FROM fact c WHERE c.dateKey IS NOT NULL AND NOT EXISTS (SELECT 1 FROM d p WHERE p.dateKey = c.dateKey) GROUP BY c.dateKey
  UNION ALL SELECT 'Bridge_MovieGenres' AS table_name, 'movieId' AS column_name, CAST(c.movieId AS VARCHAR) AS value, count(*) AS rows FROM bmg c WHERE c.movieId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dm p WHERE p.movieId = c.movieId) GROUP BY c.movieId
  UNION ALL SELECT 'Bridge_MovieGenres' AS table_name, 'genreId' AS column_name, CAST(c.genreId AS VARCHAR) AS value, count(*) AS rows FROM bmg c WHERE c.genreId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dg p WHERE p.genreId = c.genreId) GROUP BY c.genreId
  UNION ALL SELECT 'Bridge_MoviePrincipals' AS table_name, 'movieId' AS column_name, CAST(c.movieId AS VARCHAR) AS value, count(*) AS rows FROM bmp c WHERE c.movieId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dm p WHERE p.movieId = c.movieId) GROUP BY c.movieId
  UNION ALL SELECT 'Bridge_MoviePrincipals' AS table_name, 'personId' AS column_name, CAST(c.personId AS VARCHAR) AS value, count(*) AS rows FROM bmp c WHERE c.personId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dp p WHERE p.personId = c.personId) GROUP BY c.personId
  UNION ALL SELECT 'Bridge_MoviePrincipals' AS table_name, 'professionId' AS column_name, CAST(c.professionId AS VARCHAR) AS value, count(*) AS rows FROM bmp c WHERE c.professionId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dpr p WHERE p.professionId = c.professionId) GROUP BY c.professionId
  UNION ALL SELECT 'Bridge_PrincipalProfessions' AS table_name, 'personId' AS column_name, CAST(c.personId AS VARCHAR) AS value, count(*) AS rows FROM bpp c WHERE c.personId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dp p WHERE p.personId = c.personId) GROUP BY c.personId
  UNION ALL SELECT 'Bridge_PrincipalProfessions' AS table_name, 'professionId' AS column_name, CAST(c.professionId AS VARCHAR) AS value, count(*) AS rows FROM bpp c WHERE c.professionId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dpr p WHERE p.professionId = c.professionId) GROUP BY c.professionId)
SELECT table_name, column_name, value, CAST(rows AS BIGINT) AS rows FROM fk

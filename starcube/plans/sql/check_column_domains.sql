-- Source values too long for the warehouse or not converting to their column type.
WITH dom AS (
  SELECT 'Fact_MovieData' AS table_name, 'movieId' AS column_name, 'too_long' AS rule, count(*) AS rows FROM movies WHERE length(tconst) > 255 HAVING count(*) > 0
  UNION ALL SELECT 'Fact_MovieData' AS table_name, 'dateKey' AS column_name, 'bad_type' AS rule, count(*) AS rows FROM movies WHERE NOT (startYear IS NULL OR startYear IN ('\N', 'NULL', '')) AND TRY_CAST(regexp_extract(startYear, '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) IS NULL HAVING count(*) > 0
  UNION ALL SELECT 'DimMovie' AS table_name, 'movieId' AS column_name, 'too_long' AS rule, count(*) AS rows FROM movies WHERE length(tconst) > 255 HAVING count(*) > 0
  UNION ALL SELECT 'DimMovie' AS table_name, 'titleType' AS column_name, 'too_long' AS rule, count(*) AS rows FROM movies WHERE length(titleType) > 255 HAVING count(*) > 0
  UNION ALL SELECT 'DimMovie' AS table_name, 'primaryTitle' AS column_name, 'too_long' AS rule, count(*) AS rows FROM movies WHERE length(primaryTitle) > 255 HAVING count(*) > 0
  UNION ALL SELECT 'DimMovie' AS table_name, 'originalTitle' AS column_name, 'too_long' AS rule, count(*) AS rows FROM movies WHERE length(originalTitle) > 255 HAVING count(*) > 0
  UNION ALL SELECT 'DimMovie' AS table_name, 'isAdult' AS column_name, 'bad_type' AS rule, count(*) AS rows FROM movies WHERE NOT (isAdult IS NULL OR isAdult IN ('\N', 'NULL', '')) AND isAdult NOT IN ('0', '1') HAVING count(*) > 0
  UNION ALL SELECT 'DimMovie' AS table_name, 'startYear' AS column_name, 'bad_type' AS rule, count(*) AS rows FROM movies WHERE NOT (startYear IS NULL OR startYear IN ('\N', 'NULL', '')) AND TRY_CAST(regexp_extract(startYear, '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) IS NULL HAVING count(*) > 0
  UNION ALL SELECT 'DimMovie' AS table_name, 'endYear' AS column_name, 'bad_type' AS rule, count(*) AS rows FROM movies WHERE NOT (endYear IS NULL OR endYear IN ('\N', 'NULL', '')) AND TRY_CAST(regexp_extract(endYear, '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) IS NULL HAVING count(*) > 0
  UNION ALL SELECT 'DimMovie' AS table_name, 'runtimeMinutes' AS column_name, 'bad_type' AS rule, count(*) AS rows FROM movies WHERE NOT (runtimeMinutes IS NULL OR runtimeMinutes IN ('\N', 'NULL', '')) AND TRY_CAST(regexp_extract(runtimeMinutes, '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) IS NULL HAVING count(*) > 0
  UNION ALL SELECT 'DimGenre' AS table_name, 'genreName' AS column_name, 'too_long' AS rule, count(*) AS rows FROM genres WHERE length(genreName) > 255 HAVING count(*) > 0
  UNION ALL SELECT 'DimPerson' AS table_name, 'personId' AS column_name, 'too_long' AS rule, count(*) AS rows FROM persons WHERE length(nconst) > 255 HAVING count(*) > 0
  UNION ALL SELECT 'DimPerson' AS table_name, 'name' AS column_name, 'too_long' AS rule, count(*) AS rows FROM persons WHERE length(primaryName) > 255 HAVING count(*) > 0
  UNION ALL SELECT 'DimPerson' AS table_name, 'birthYear' AS column_name, 'bad_type' AS rule, count(*) AS rows FROM persons WHERE NOT (birthYear IS NULL OR birthYear IN ('\N', 'NULL', '')) AND TRY_CAST(regexp_extract(birthYear, '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) IS NULL HAVING count(*) > 0
  UNION ALL SELECT 'DimPerson' AS table_name, 'deathYear' AS column_name, 'bad_type' AS rule, count(*) AS rows FROM persons WHERE NOT (deathYear IS NULL OR deathYear IN ('\N', 'NULL', '')) AND TRY_CAST(regexp_extract(deathYear, '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) IS NULL HAVING count(*) > 0
  UNION ALL SELECT 'DimProfession' AS table_name, 'profession' AS column_name, 'too_long' AS rule, count(*) AS rows FROM professions WHERE length(profession) > 255 HAVING count(*) > 0
  UNION ALL SELECT 'Bridge_MovieGenres' AS table_name, 'movieId' AS column_name, 'too_long' AS rule, count(*) AS rows FROM movie_genres WHERE length(tconst) > 255 HAVING count(*) > 0
  UNION ALL SELECT 'Bridge_MoviePrincipals' AS table_name, 'movieId' AS column_name, 'too_long' AS rule, count(*) AS rows FROM principals WHERE length(tconst) > 255 HAVING count(*) > 0
  UNION ALL SELECT 'Bridge_MoviePrincipals' AS table_name, 'personId' AS column_name, 'too_long' AS rule, count(*) AS rows FROM principals WHERE length(nconst) > 255 HAVING count(*) > 0
  UNION ALL SELECT 'Bridge_MoviePrincipals' AS table_name, 'job' AS column_name, 'too_long' AS rule, count(*) AS rows FROM principals WHERE length(job) > 255 HAVING count(*) > 0
  UNION ALL SELECT 'Bridge_MoviePrincipals' AS table_name, 'characters' AS column_name, 'too_long' AS rule, count(*) AS rows FROM principals WHERE length(characters) > 255 HAVING count(*) > 0
  UNION ALL SELECT 'Bridge_PrincipalProfessions' AS table_name, 'personId' AS column_name, 'too_long' AS rule, count(*) AS rows FROM name_professions WHERE length(nconst) > 255 HAVING count(*) > 0)
SELECT table_name, column_name, rule, CAST(rows AS BIGINT) AS rows FROM dom

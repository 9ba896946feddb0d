-- Rows written per star table: as many as each source, and the padded year range.
WITH yb AS (
  SELECT min(TRY_CAST(regexp_extract(startYear, '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER)) AS lo, max(TRY_CAST(regexp_extract(startYear, '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER)) AS hi FROM movies),
d AS (
  SELECT CAST(y AS INTEGER) AS year, CAST(y AS INTEGER) AS dateKey
  FROM (SELECT unnest(range(lo - 5, hi + 6)) AS y FROM yb WHERE lo IS NOT NULL) r),
counts AS (
  SELECT 'Fact_MovieData' AS table_name, (SELECT count(*) FROM movies) AS row_count
  UNION ALL SELECT 'DimMovie', (SELECT count(*) FROM movies)
  UNION ALL SELECT 'DimGenre', (SELECT count(*) FROM genres)
  UNION ALL SELECT 'DimDate', (SELECT count(*) FROM d)
  UNION ALL SELECT 'DimPerson', (SELECT count(*) FROM persons)
  UNION ALL SELECT 'DimProfession', (SELECT count(*) FROM professions)
  UNION ALL SELECT 'Bridge_MovieGenres', (SELECT count(*) FROM movie_genres)
  UNION ALL SELECT 'Bridge_MoviePrincipals', (SELECT count(*) FROM principals)
  UNION ALL SELECT 'Bridge_PrincipalProfessions', (SELECT count(*) FROM name_professions))
SELECT table_name, CAST(row_count AS BIGINT) AS row_count FROM counts

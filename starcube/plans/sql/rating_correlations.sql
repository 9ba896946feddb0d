-- Pearson's correlation of ratings with runtime, release year and birth year, overall and per genre.
WITH m AS (
  SELECT tconst, averageRating, TRY_CAST(regexp_extract(runtimeMinutes, '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS runtimeMinutes,
         TRY_CAST(regexp_extract(startYear, '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS startYear
  FROM (SELECT DISTINCT * FROM movies) s WHERE averageRating IS NOT NULL),
p AS (
  SELECT nconst, TRY_CAST(regexp_extract(birthYear, '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS birthYear FROM (SELECT DISTINCT * FROM persons) s),
pairs AS (
  SELECT 'runtimeMinutes' AS factor, tconst, runtimeMinutes AS x, averageRating AS y FROM m
  UNION ALL SELECT 'startYear', tconst, startYear, averageRating FROM m
  UNION ALL SELECT 'birthYear', tconst, birthYear, averageRating
  FROM m JOIN (SELECT DISTINCT * FROM principals) c USING (tconst) JOIN p USING (nconst)),
links AS (
  SELECT tconst, NULL AS genreName FROM m
  UNION ALL SELECT tconst, genreName FROM (SELECT DISTINCT * FROM movie_genres) mg JOIN genres USING (genreId))
SELECT factor, genreName, count(*) AS pairs,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS correlation
FROM pairs JOIN links USING (tconst) WHERE x IS NOT NULL
GROUP BY factor, genreName

-- Rows written by each of the five stored analyses, in index order.
SELECT 1 AS task_index, CAST(count(*) AS BIGINT) AS row_count FROM (
WITH m AS (
  SELECT CASE WHEN tconst IN ('\N', 'NULL', '') THEN NULL ELSE tconst END AS movieId,
         CASE WHEN titleType IN ('\N', 'NULL', '') THEN NULL ELSE titleType END AS titleType,
         CASE WHEN primaryTitle IN ('\N', 'NULL', '') THEN NULL ELSE primaryTitle END AS primaryTitle,
         CASE WHEN originalTitle IN ('\N', 'NULL', '') THEN NULL ELSE originalTitle END AS originalTitle,
         CASE isAdult WHEN '1' THEN true WHEN '0' THEN false END AS isAdult,
         TRY_CAST(regexp_extract(startYear, '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS startYear,
         TRY_CAST(regexp_extract(endYear, '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS endYear,
         TRY_CAST(regexp_extract(runtimeMinutes, '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS runtimeMinutes,
         averageRating, numVotes
  FROM (SELECT DISTINCT * FROM movies) s),
mg AS (
  SELECT CASE WHEN tconst IN ('\N', 'NULL', '') THEN NULL ELSE tconst END AS movieId, genreId FROM (SELECT DISTINCT * FROM movie_genres) s),
g AS (
  SELECT genreId, CASE WHEN genreName IN ('\N', 'NULL', '') THEN NULL ELSE genreName END AS genreName FROM (SELECT DISTINCT * FROM genres) s)
SELECT avg(m.averageRating) AS averageRating, g.genreName
FROM m JOIN mg ON m.movieId = mg.movieId JOIN g ON mg.genreId = g.genreId
GROUP BY g.genreName
ORDER BY averageRating DESC NULLS LAST, genreName ASC NULLS FIRST
) t1
  UNION ALL
SELECT 2 AS task_index, CAST(count(*) AS BIGINT) AS row_count FROM (
WITH m AS (
  SELECT CASE WHEN tconst IN ('\N', 'NULL', '') THEN NULL ELSE tconst END AS movieId,
         CASE WHEN titleType IN ('\N', 'NULL', '') THEN NULL ELSE titleType END AS titleType,
         CASE WHEN primaryTitle IN ('\N', 'NULL', '') THEN NULL ELSE primaryTitle END AS primaryTitle,
         CASE WHEN originalTitle IN ('\N', 'NULL', '') THEN NULL ELSE originalTitle END AS originalTitle,
         CASE isAdult WHEN '1' THEN true WHEN '0' THEN false END AS isAdult,
         TRY_CAST(regexp_extract(startYear, '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS startYear,
         TRY_CAST(regexp_extract(endYear, '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS endYear,
         TRY_CAST(regexp_extract(runtimeMinutes, '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS runtimeMinutes,
         averageRating, numVotes
  FROM (SELECT DISTINCT * FROM movies) s)
SELECT avg(averageRating) AS averageRating, startYear
FROM m
GROUP BY startYear
ORDER BY averageRating DESC NULLS LAST, startYear ASC NULLS FIRST
) t2
  UNION ALL
SELECT 3 AS task_index, CAST(count(*) AS BIGINT) AS row_count FROM (
WITH m AS (
  SELECT CASE WHEN tconst IN ('\N', 'NULL', '') THEN NULL ELSE tconst END AS movieId,
         CASE WHEN titleType IN ('\N', 'NULL', '') THEN NULL ELSE titleType END AS titleType,
         CASE WHEN primaryTitle IN ('\N', 'NULL', '') THEN NULL ELSE primaryTitle END AS primaryTitle,
         CASE WHEN originalTitle IN ('\N', 'NULL', '') THEN NULL ELSE originalTitle END AS originalTitle,
         CASE isAdult WHEN '1' THEN true WHEN '0' THEN false END AS isAdult,
         TRY_CAST(regexp_extract(startYear, '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS startYear,
         TRY_CAST(regexp_extract(endYear, '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS endYear,
         TRY_CAST(regexp_extract(runtimeMinutes, '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS runtimeMinutes,
         averageRating, numVotes
  FROM (SELECT DISTINCT * FROM movies) s),
mg AS (
  SELECT CASE WHEN tconst IN ('\N', 'NULL', '') THEN NULL ELSE tconst END AS movieId, genreId FROM (SELECT DISTINCT * FROM movie_genres) s),
g AS (
  SELECT genreId, CASE WHEN genreName IN ('\N', 'NULL', '') THEN NULL ELSE genreName END AS genreName FROM (SELECT DISTINCT * FROM genres) s),
t AS (
  SELECT g.genreName, avg(m.averageRating) AS averageRating,
         CAST(sum(m.runtimeMinutes) // count(m.runtimeMinutes) AS INTEGER) AS averageRuntime
  FROM m JOIN mg ON m.movieId = mg.movieId JOIN g ON mg.genreId = g.genreId
  GROUP BY g.genreName)
SELECT genreName, averageRating, averageRuntime FROM t
) t3
  UNION ALL
SELECT 4 AS task_index, CAST(count(*) AS BIGINT) AS row_count FROM (
WITH m AS (
  SELECT CASE WHEN tconst IN ('\N', 'NULL', '') THEN NULL ELSE tconst END AS movieId,
         CASE WHEN titleType IN ('\N', 'NULL', '') THEN NULL ELSE titleType END AS titleType,
         CASE WHEN primaryTitle IN ('\N', 'NULL', '') THEN NULL ELSE primaryTitle END AS primaryTitle,
         CASE WHEN originalTitle IN ('\N', 'NULL', '') THEN NULL ELSE originalTitle END AS originalTitle,
         CASE isAdult WHEN '1' THEN true WHEN '0' THEN false END AS isAdult,
         TRY_CAST(regexp_extract(startYear, '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS startYear,
         TRY_CAST(regexp_extract(endYear, '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS endYear,
         TRY_CAST(regexp_extract(runtimeMinutes, '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS runtimeMinutes,
         averageRating, numVotes
  FROM (SELECT DISTINCT * FROM movies) s),
c AS (
  SELECT CASE WHEN tconst IN ('\N', 'NULL', '') THEN NULL ELSE tconst END AS movieId, CASE WHEN nconst IN ('\N', 'NULL', '') THEN NULL ELSE nconst END AS personId FROM (SELECT DISTINCT * FROM principals) s),
p AS (
  SELECT CASE WHEN nconst IN ('\N', 'NULL', '') THEN NULL ELSE nconst END AS personId, CASE WHEN primaryName IN ('\N', 'NULL', '') THEN NULL ELSE primaryName END AS name,
         TRY_CAST(regexp_extract(birthYear, '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS birthYear, TRY_CAST(regexp_extract(deathYear, '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS deathYear
  FROM (SELECT DISTINCT * FROM persons) s)
SELECT p.birthYear, avg(m.averageRating) AS averageRating
FROM m JOIN c ON m.movieId = c.movieId JOIN p ON c.personId = p.personId
WHERE p.birthYear IS NOT NULL
GROUP BY p.birthYear
ORDER BY p.birthYear
) t4
  UNION ALL
SELECT 5 AS task_index, CAST(count(*) AS BIGINT) AS row_count FROM (
WITH m AS (
  SELECT CASE WHEN tconst IN ('\N', 'NULL', '') THEN NULL ELSE tconst END AS movieId,
         CASE WHEN titleType IN ('\N', 'NULL', '') THEN NULL ELSE titleType END AS titleType,
         CASE WHEN primaryTitle IN ('\N', 'NULL', '') THEN NULL ELSE primaryTitle END AS primaryTitle,
         CASE WHEN originalTitle IN ('\N', 'NULL', '') THEN NULL ELSE originalTitle END AS originalTitle,
         CASE isAdult WHEN '1' THEN true WHEN '0' THEN false END AS isAdult,
         TRY_CAST(regexp_extract(startYear, '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS startYear,
         TRY_CAST(regexp_extract(endYear, '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS endYear,
         TRY_CAST(regexp_extract(runtimeMinutes, '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS runtimeMinutes,
         averageRating, numVotes
  FROM (SELECT DISTINCT * FROM movies) s),
t AS (
  SELECT startYear,
         CAST(sum(CAST(averageRating AS DECIMAL(38, 10))) AS DOUBLE) / count(averageRating) AS averageRating,
         CAST(sum(runtimeMinutes) // count(runtimeMinutes) AS INTEGER) AS averageRuntime
  FROM m
  WHERE startYear IS NOT NULL AND runtimeMinutes IS NOT NULL
  GROUP BY startYear)
SELECT startYear, averageRating, averageRuntime FROM t ORDER BY startYear
) t5

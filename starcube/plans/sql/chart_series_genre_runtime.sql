-- Runtime-versus-rating points per genre, labelled by genre.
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
SELECT averageRuntime AS x, averageRating AS y, genreName AS label FROM t

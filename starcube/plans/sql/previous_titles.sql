-- For every dated title in a person's career, the one before it.
WITH t AS (
  SELECT tconst AS movieId, TRY_CAST(regexp_extract(startYear, '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS startYear, averageRating FROM (SELECT DISTINCT * FROM movies) m),
c AS (
  SELECT DISTINCT nconst AS personId, tconst AS movieId FROM principals WHERE nconst IN (SELECT nconst FROM persons))
SELECT personId, movieId, lag(movieId) OVER career AS previousMovieId, startYear - lag(startYear) OVER career AS yearsSince,
       averageRating - lag(averageRating) OVER career AS ratingChange
FROM c JOIN t USING (movieId) WHERE startYear IS NOT NULL
WINDOW career AS (PARTITION BY personId ORDER BY startYear, movieId)

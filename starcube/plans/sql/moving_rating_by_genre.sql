-- Mean rating per genre and year, and over the last five years together.
WITH t AS (
  SELECT genreName, TRY_CAST(regexp_extract(startYear, '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS year, averageRating
  FROM (SELECT DISTINCT * FROM movies) m
  JOIN (SELECT DISTINCT tconst, genreName FROM movie_genres JOIN genres USING (genreId)) g USING (tconst)
  WHERE averageRating IS NOT NULL AND TRY_CAST(regexp_extract(startYear, '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) IS NOT NULL),
y AS (SELECT genreName, CAST(unnest(range(min(year), max(year) + 1)) AS INTEGER) AS year FROM t GROUP BY genreName)
SELECT y.genreName, y.year, count(*) FILTER (t.year = y.year) AS titles,
       avg(averageRating) FILTER (t.year = y.year) AS averageRating, avg(averageRating) AS movingRating
FROM y LEFT JOIN t ON t.genreName = y.genreName AND t.year BETWEEN y.year - 4 AND y.year
GROUP BY ALL

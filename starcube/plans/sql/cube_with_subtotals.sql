-- Mean rating and total votes for every subset of genre, title type and start year.
-- Levels without the genre count every title once.
WITH m AS (
  SELECT tconst, CASE WHEN titleType IN ('\N', 'NULL', '') THEN NULL ELSE titleType END AS titleType,
         TRY_CAST(regexp_extract(startYear, '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS startYear, averageRating, numVotes
  FROM (SELECT DISTINCT * FROM movies) s),
l AS (
  SELECT m.*, g.genreName
  FROM m JOIN (SELECT DISTINCT * FROM movie_genres) mg USING (tconst) JOIN genres g USING (genreId))
SELECT concat_ws(',', CASE WHEN grouping(genreName) = 0 THEN 'genreName' END,
                      CASE WHEN grouping(titleType) = 0 THEN 'titleType' END,
                      CASE WHEN grouping(startYear) = 0 THEN 'startYear' END) AS level,
       genreName, titleType, startYear, avg(averageRating) AS averageRating, CAST(sum(numVotes) AS BIGINT) AS numVotes
FROM l
GROUP BY GROUPING SETS ((genreName, titleType, startYear), (genreName, titleType), (genreName, startYear), (genreName))
UNION ALL
SELECT concat_ws(',', CASE WHEN grouping(titleType) = 0 THEN 'titleType' END,
                      CASE WHEN grouping(startYear) = 0 THEN 'startYear' END),
       NULL, titleType, startYear, avg(averageRating), CAST(sum(numVotes) AS BIGINT)
FROM m
GROUP BY GROUPING SETS ((titleType, startYear), (titleType), (startYear), ())

-- Titles, active years, ratings, votes and main genre of each credited person.
WITH m AS (
  SELECT tconst, TRY_CAST(regexp_extract(startYear, '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS startYear, averageRating, numVotes
  FROM (SELECT DISTINCT * FROM movies) s),
c AS (SELECT DISTINCT nconst, tconst FROM principals),
g AS (SELECT DISTINCT tconst, genreName FROM movie_genres JOIN genres USING (genreId)),
main AS (
  SELECT nconst, genreName
  FROM c JOIN m USING (tconst) JOIN g USING (tconst) GROUP BY nconst, genreName
  QUALIFY row_number() OVER (PARTITION BY nconst ORDER BY count(*) DESC, genreName) = 1)
SELECT p.nconst AS personId, CASE WHEN primaryName IN ('\N', 'NULL', '') THEN NULL ELSE primaryName END AS name, count(*) AS titles,
       min(startYear) AS firstYear, max(startYear) AS lastYear, avg(averageRating) AS averageRating,
       CAST(sum(numVotes) AS BIGINT) AS numVotes, any_value(main.genreName) AS mainGenre
FROM (SELECT DISTINCT * FROM persons) p JOIN c ON c.nconst = p.nconst JOIN m USING (tconst)
LEFT JOIN main ON main.nconst = p.nconst
GROUP BY p.nconst, primaryName

-- Films that are drama or comedy and credit somebody born in the 1960s, by start year, each title once.
SELECT TRY_CAST(regexp_extract(startYear, '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS startYear, count(*) AS titles, avg(averageRating) AS averageRating, CAST(sum(numVotes) AS BIGINT) AS numVotes
FROM (SELECT DISTINCT * FROM movies) m
WHERE titleType = 'movie'
  AND tconst IN (SELECT tconst FROM movie_genres JOIN genres USING (genreId) WHERE genreName IN ('Drama', 'Comedy'))
  AND tconst IN (SELECT tconst FROM principals JOIN persons USING (nconst)
                 WHERE TRY_CAST(regexp_extract(birthYear, '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) BETWEEN 1960 AND 1969)
GROUP BY 1

-- Titles, mean rating and votes per genre and start year.
SELECT genreName, TRY_CAST(regexp_extract(startYear, '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS startYear, count(*) AS titles, avg(averageRating) AS averageRating, CAST(sum(numVotes) AS BIGINT) AS numVotes
FROM (SELECT DISTINCT * FROM movies) m
JOIN (SELECT DISTINCT tconst, genreName FROM movie_genres JOIN genres USING (genreId)) g USING (tconst)
GROUP BY ALL

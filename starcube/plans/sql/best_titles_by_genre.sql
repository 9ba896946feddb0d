-- The ten best-rated titles of each genre among those with 1000 votes or more.
SELECT genreName,
       CAST(row_number() OVER (PARTITION BY genreName ORDER BY averageRating DESC, numVotes DESC, tconst) AS INTEGER) AS rank,
       tconst AS movieId, CASE WHEN primaryTitle IN ('\N', 'NULL', '') THEN NULL ELSE primaryTitle END AS primaryTitle, averageRating, numVotes
FROM (SELECT DISTINCT * FROM movies) m
JOIN (SELECT DISTINCT tconst, genreName FROM movie_genres JOIN genres USING (genreId)) g USING (tconst)
WHERE averageRating IS NOT NULL AND numVotes >= 1000
QUALIFY rank <= 10

-- Bridge_MovieGenres from the link source, every row kept.
SELECT CASE WHEN tconst IN ('\N', 'NULL', '') THEN NULL ELSE tconst END AS movieId, genreId FROM movie_genres

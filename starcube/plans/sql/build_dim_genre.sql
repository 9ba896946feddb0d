-- DimGenre from the genre list, every row kept.
SELECT genreId, CASE WHEN genreName IN ('\N', 'NULL', '') THEN NULL ELSE genreName END AS genreName FROM genres

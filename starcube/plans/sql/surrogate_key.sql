-- The rating fact numbered 1..N in title-id order.
SELECT CAST(row_number() OVER (ORDER BY movieId NULLS FIRST) AS BIGINT) AS factId,
       movieId, dateKey, averageRating, numVotes
FROM (SELECT CASE WHEN tconst IN ('\N', 'NULL', '') THEN NULL ELSE tconst END AS movieId, TRY_CAST(regexp_extract(startYear, '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS dateKey, averageRating, numVotes
      FROM movies) t

-- Runtime-by-year points labelled with the mean rating to two decimals.
WITH m AS (
  SELECT CASE WHEN tconst IN ('\N', 'NULL', '') THEN NULL ELSE tconst END AS movieId,
         CASE WHEN titleType IN ('\N', 'NULL', '') THEN NULL ELSE titleType END AS titleType,
         CASE WHEN primaryTitle IN ('\N', 'NULL', '') THEN NULL ELSE primaryTitle END AS primaryTitle,
         CASE WHEN originalTitle IN ('\N', 'NULL', '') THEN NULL ELSE originalTitle END AS originalTitle,
         CASE isAdult WHEN '1' THEN true WHEN '0' THEN false END AS isAdult,
         TRY_CAST(regexp_extract(startYear, '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS startYear,
         TRY_CAST(regexp_extract(endYear, '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS endYear,
         TRY_CAST(regexp_extract(runtimeMinutes, '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS runtimeMinutes,
         averageRating, numVotes
  FROM (SELECT DISTINCT * FROM movies) s),
t AS (
  SELECT startYear,
         CAST(sum(CAST(averageRating AS DECIMAL(38, 10))) AS DOUBLE) / count(averageRating) AS averageRating,
         CAST(sum(runtimeMinutes) // count(runtimeMinutes) AS INTEGER) AS averageRuntime
  FROM m
  WHERE startYear IS NOT NULL AND runtimeMinutes IS NOT NULL
  GROUP BY startYear)
SELECT startYear AS x, averageRuntime AS y, CASE WHEN averageRating IS NULL THEN NULL ELSE printf('%.2f', round(CAST(averageRating AS DECIMAL(38, 12)), 2)) END AS label FROM t

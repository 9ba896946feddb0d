-- Mean rating and total votes per year of the year table, best first.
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
yb AS (
  SELECT min(TRY_CAST(regexp_extract(startYear, '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER)) AS lo, max(TRY_CAST(regexp_extract(startYear, '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER)) AS hi FROM movies),
d AS (
  SELECT CAST(y AS INTEGER) AS year, CAST(y AS INTEGER) AS dateKey
  FROM (SELECT unnest(range(lo - 5, hi + 6)) AS y FROM yb WHERE lo IS NOT NULL) r)
SELECT avg(averageRating) AS averageRating, CAST(sum(numVotes) AS BIGINT) AS numVotes, d.year
FROM m JOIN d ON m.startYear = d.dateKey
GROUP BY d.year
ORDER BY averageRating DESC NULLS LAST, numVotes DESC NULLS LAST, year ASC NULLS FIRST

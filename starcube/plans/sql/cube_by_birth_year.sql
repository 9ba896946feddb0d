-- Mean rating and total votes per credited person's birthYear, one contribution per credit.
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
c AS (
  SELECT CASE WHEN tconst IN ('\N', 'NULL', '') THEN NULL ELSE tconst END AS movieId, CASE WHEN nconst IN ('\N', 'NULL', '') THEN NULL ELSE nconst END AS personId FROM (SELECT DISTINCT * FROM principals) s),
p AS (
  SELECT CASE WHEN nconst IN ('\N', 'NULL', '') THEN NULL ELSE nconst END AS personId, CASE WHEN primaryName IN ('\N', 'NULL', '') THEN NULL ELSE primaryName END AS name,
         TRY_CAST(regexp_extract(birthYear, '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS birthYear, TRY_CAST(regexp_extract(deathYear, '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS deathYear
  FROM (SELECT DISTINCT * FROM persons) s)
SELECT avg(averageRating) AS averageRating, CAST(sum(numVotes) AS BIGINT) AS numVotes, p.birthYear
FROM m JOIN c ON m.movieId = c.movieId JOIN p ON c.personId = p.personId
GROUP BY p.birthYear
ORDER BY averageRating DESC NULLS LAST, numVotes DESC NULLS LAST, birthYear ASC NULLS FIRST

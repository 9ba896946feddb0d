-- Mean rating and total votes per career profession, per credit and profession.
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
np AS (
  SELECT CASE WHEN nconst IN ('\N', 'NULL', '') THEN NULL ELSE nconst END AS personId, professionId FROM (SELECT DISTINCT * FROM name_professions) s),
pr AS (
  SELECT professionId, CASE WHEN profession IN ('\N', 'NULL', '') THEN NULL ELSE profession END AS profession FROM (SELECT DISTINCT * FROM professions) s)
SELECT avg(averageRating) AS averageRating, CAST(sum(numVotes) AS BIGINT) AS numVotes, pr.profession
FROM m JOIN c ON m.movieId = c.movieId
  JOIN np ON c.personId = np.personId
  JOIN pr ON np.professionId = pr.professionId
GROUP BY pr.profession
ORDER BY averageRating DESC NULLS LAST, numVotes DESC NULLS LAST, profession ASC NULLS FIRST

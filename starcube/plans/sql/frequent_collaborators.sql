-- The ten people each person shares the most titles with.
WITH c AS (
  SELECT DISTINCT nconst, tconst FROM principals
  WHERE tconst IN (SELECT tconst FROM movies) AND nconst IN (SELECT nconst FROM persons)),
shared AS (
  SELECT a.nconst AS personId, b.nconst AS partnerId, count(*) AS sharedTitles
  FROM c a JOIN c b ON a.tconst = b.tconst AND a.nconst <> b.nconst GROUP BY ALL)
SELECT personId, CAST(row_number() OVER (PARTITION BY personId ORDER BY sharedTitles DESC, partnerId) AS INTEGER) AS rank,
       partnerId, CASE WHEN primaryName IN ('\N', 'NULL', '') THEN NULL ELSE primaryName END AS partnerName, sharedTitles
FROM shared JOIN (SELECT DISTINCT * FROM persons) p ON p.nconst = partnerId
QUALIFY rank <= 10

-- Every year from the earliest start year minus five to the latest plus five.
WITH yb AS (
  SELECT min(TRY_CAST(regexp_extract(startYear, '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER)) AS lo, max(TRY_CAST(regexp_extract(startYear, '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER)) AS hi FROM movies),
d AS (
  SELECT CAST(y AS INTEGER) AS year, CAST(y AS INTEGER) AS dateKey
  FROM (SELECT unnest(range(lo - 5, hi + 6)) AS y FROM yb WHERE lo IS NOT NULL) r)
SELECT year, dateKey FROM d

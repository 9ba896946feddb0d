-- DimPerson from the people source, every row kept.
SELECT CASE WHEN nconst IN ('\N', 'NULL', '') THEN NULL ELSE nconst END AS personId, CASE WHEN primaryName IN ('\N', 'NULL', '') THEN NULL ELSE primaryName END AS name,
       TRY_CAST(regexp_extract(birthYear, '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS birthYear, TRY_CAST(regexp_extract(deathYear, '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS deathYear
FROM persons

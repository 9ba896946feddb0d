-- DimMovie as written to CSV and read back as text: missing values as NULL.
SELECT coalesce(CASE WHEN tconst IN ('\N', 'NULL', '') THEN NULL ELSE tconst END, 'NULL') AS movieId,
       coalesce(CASE WHEN titleType IN ('\N', 'NULL', '') THEN NULL ELSE titleType END, 'NULL') AS titleType, coalesce(CASE WHEN primaryTitle IN ('\N', 'NULL', '') THEN NULL ELSE primaryTitle END, 'NULL') AS primaryTitle, coalesce(CASE WHEN originalTitle IN ('\N', 'NULL', '') THEN NULL ELSE originalTitle END, 'NULL') AS originalTitle,
       CASE isAdult WHEN '1' THEN 'true' WHEN '0' THEN 'false' ELSE 'NULL' END AS isAdult,
       coalesce(CAST(TRY_CAST(regexp_extract(startYear, '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS VARCHAR), 'NULL') AS startYear, coalesce(CAST(TRY_CAST(regexp_extract(endYear, '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS VARCHAR), 'NULL') AS endYear, coalesce(CAST(TRY_CAST(regexp_extract(runtimeMinutes, '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS VARCHAR), 'NULL') AS runtimeMinutes
FROM movies

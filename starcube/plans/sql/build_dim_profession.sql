-- DimProfession from the profession list, every row kept.
SELECT professionId, CASE WHEN profession IN ('\N', 'NULL', '') THEN NULL ELSE profession END AS profession FROM professions

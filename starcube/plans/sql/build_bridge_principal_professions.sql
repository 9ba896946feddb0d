-- Bridge_PrincipalProfessions from the career source, every row kept.
SELECT CASE WHEN nconst IN ('\N', 'NULL', '') THEN NULL ELSE nconst END AS personId, professionId FROM name_professions

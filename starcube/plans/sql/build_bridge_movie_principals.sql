-- Bridge_MoviePrincipals from the credit source, every row kept.
SELECT principalId, CASE WHEN tconst IN ('\N', 'NULL', '') THEN NULL ELSE tconst END AS movieId, ordering, CASE WHEN nconst IN ('\N', 'NULL', '') THEN NULL ELSE nconst END AS personId,
       CASE WHEN job IN ('\N', 'NULL', '') THEN NULL ELSE job END AS job, CASE WHEN characters IN ('\N', 'NULL', '') THEN NULL ELSE characters END AS characters, professionId
FROM principals

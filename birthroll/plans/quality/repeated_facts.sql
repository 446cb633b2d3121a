-- The combinations of name, sex, year and state that several facts share.
SELECT nm_code, sex_code, yob, st_abbr, count(*) AS n_rows
FROM registries
GROUP BY ALL
HAVING count(*) > 1

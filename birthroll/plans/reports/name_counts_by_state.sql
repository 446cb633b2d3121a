-- The births of girls named Alexa in each state but DC.
SELECT lower(st_name) AS state, TRY_CAST(sum(total) AS INTEGER) AS total
FROM registries JOIN first_names USING (nm_code) JOIN states USING (st_abbr)
WHERE nm_label = 'Alexa' AND sex_code = 'F' AND st_abbr <> 'DC'
GROUP BY 1

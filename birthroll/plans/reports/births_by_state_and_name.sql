-- The births of girls per state and name.
SELECT st_abbr, nm_label, sum(total)::BIGINT AS total
FROM registries JOIN first_names USING (nm_code) JOIN states USING (st_abbr)
WHERE sex_code = 'F'
GROUP BY ALL

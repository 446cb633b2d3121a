-- The facts of known names, with labels in place of codes.
SELECT nm_label, sex_code, yob, st_abbr, st_name, total
FROM registries JOIN first_names USING (nm_code) LEFT JOIN states USING (st_abbr)

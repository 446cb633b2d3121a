-- Every fact with the labels of its name and state, where they are known.
SELECT nm_code, nm_label, sex_code, yob, st_abbr, st_name, total
FROM registries LEFT JOIN first_names USING (nm_code) LEFT JOIN states USING (st_abbr)

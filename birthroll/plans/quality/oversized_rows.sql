-- The state rows with text that is too long for the star's columns.
SELECT * FROM state_counts
WHERE length(nm_label) > 20 OR length(sex_code) > 1 OR length(st_abbr) > 2

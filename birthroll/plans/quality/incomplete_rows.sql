-- The state rows that lack a required value.
SELECT * FROM state_counts
WHERE nm_label IS NULL OR sex_code IS NULL OR yob IS NULL OR total IS NULL

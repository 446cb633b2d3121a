-- Each fact with the first constraint that it breaks, given the dimension rows that can be loaded.
WITH names AS (
    SELECT min(nm_code) FROM first_names WHERE length(nm_label) <= 20 GROUP BY nm_label
),
codes AS (
    SELECT min(st_abbr) FROM states WHERE length(st_abbr) <= 2 AND length(st_name) <= 20
    GROUP BY st_name
)
SELECT *, CASE
    WHEN nm_code NOT IN (FROM names) THEN 'name_fk'
    WHEN st_abbr IS NOT NULL AND st_abbr NOT IN (FROM codes) THEN 'state_fk'
    WHEN sex_code NOT IN ('F', 'M') THEN 'sex_chk'
    ELSE 'loaded'
END AS outcome
FROM registries

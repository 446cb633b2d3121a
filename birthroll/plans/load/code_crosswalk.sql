-- Each label's code before and after a refresh.
WITH parsed AS (
    SELECT true AS is_national, nm_label, sex_code, yob, NULL AS st_abbr, total FROM national_counts
    UNION ALL
    SELECT false, nm_label, sex_code, yob, st_abbr, total FROM state_counts
),
valid AS (
    SELECT * FROM parsed
    WHERE length(nm_label) BETWEEN 1 AND 20 AND sex_code IN ('F', 'M')
        AND yob IS NOT NULL AND total IS NOT NULL
        AND (st_abbr IS NULL OR st_abbr IN (SELECT st_abbr FROM states))
),
codes AS (
    SELECT nm_label, row_number() OVER (ORDER BY nm_label) AS nm_code
    FROM (SELECT DISTINCT nm_label FROM valid)
)
SELECT nm_label, old_code, nm_code AS new_code,
    CASE WHEN old_code IS NULL THEN 'added' WHEN nm_code IS NULL THEN 'dropped' ELSE 'kept' END
        AS outcome
FROM (SELECT nm_label, min(nm_code) AS old_code FROM first_names GROUP BY ALL)
FULL JOIN codes USING (nm_label)

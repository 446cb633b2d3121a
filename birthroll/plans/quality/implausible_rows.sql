-- The state rows that cannot be right although they break no constraint.
WITH nation AS (
    SELECT nm_label, sex_code, yob, max(total) AS national_total FROM national_counts GROUP BY ALL
),
valid AS (
    SELECT * FROM state_counts
    WHERE length(nm_label) BETWEEN 1 AND 20 AND sex_code IN ('F', 'M')
        AND yob IS NOT NULL AND total IS NOT NULL
        AND (st_abbr IS NULL OR st_abbr IN (SELECT st_abbr FROM states))
)
SELECT *, CASE
    WHEN total < 5 THEN 'below_threshold'
    WHEN yob < 1910 THEN 'too_early'
    WHEN total > national_total THEN 'exceeds_nation'
END AS reason
FROM valid LEFT JOIN nation USING (nm_label, sex_code, yob)
WHERE reason IS NOT NULL

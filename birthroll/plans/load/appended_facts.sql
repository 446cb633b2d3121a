-- The facts of the years that the stored star lacks, under old or newly given codes.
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
        AND yob NOT IN (SELECT yob FROM registries)
),
codes AS (
    SELECT nm_label, min(nm_code) AS nm_code FROM first_names GROUP BY ALL
    UNION ALL
    SELECT nm_label,
        row_number() OVER (ORDER BY nm_label) + (SELECT coalesce(max(nm_code), 0) FROM first_names)
    FROM (SELECT nm_label FROM valid EXCEPT SELECT nm_label FROM first_names)
),
state_sums AS (
    SELECT nm_label, sex_code, yob, sum(total) AS reported FROM valid WHERE NOT is_national
    GROUP BY ALL
),
facts AS (
    SELECT nm_label, sex_code, yob, st_abbr, total FROM valid WHERE NOT is_national
    UNION ALL
    SELECT nm_label, sex_code, yob, NULL, total - coalesce(reported, 0)
    FROM valid LEFT JOIN state_sums USING (nm_label, sex_code, yob)
    WHERE is_national AND total > coalesce(reported, 0)
)
SELECT nm_code, nm_label, sex_code, yob, st_abbr, total::BIGINT AS total
FROM facts JOIN codes USING (nm_label)

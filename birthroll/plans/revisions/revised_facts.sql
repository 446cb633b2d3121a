-- The labelled facts of a full load after each valid key's latest revision.
WITH parsed AS (
    SELECT 'national' AS feed, nm_label, sex_code, yob, NULL AS st_abbr, total FROM national_counts
    UNION ALL
    SELECT 'state', nm_label, sex_code, yob, st_abbr, total FROM state_counts
    UNION ALL
    SELECT 'revision', nm_label, sex_code, yob, st_abbr, total FROM count_revisions
    QUALIFY row_number() OVER (
        PARTITION BY nm_label, sex_code, yob, st_abbr ORDER BY issued_at DESC, revision_id DESC
    ) = 1
),
valid AS (
    SELECT * FROM parsed
    WHERE length(nm_label) BETWEEN 1 AND 20 AND sex_code IN ('F', 'M')
        AND yob IS NOT NULL AND (total IS NOT NULL OR feed = 'revision')
        AND (st_abbr IS NULL OR st_abbr IN (SELECT st_abbr FROM states))
),
codes AS (
    SELECT nm_label, row_number() OVER (ORDER BY bool_and(feed = 'revision'), nm_label) AS nm_code
    FROM valid WHERE total IS NOT NULL
    GROUP BY nm_label
),
revised AS (
    SELECT * FROM valid WHERE feed <> 'national'
    QUALIFY feed = min(feed) OVER (PARTITION BY nm_label, sex_code, yob, st_abbr)
),
state_sums AS (
    SELECT nm_label, sex_code, yob, sum(total) AS reported FROM revised GROUP BY ALL
),
facts AS (
    SELECT nm_label, sex_code, yob, st_abbr, total FROM revised WHERE total IS NOT NULL
    UNION ALL
    SELECT nm_label, sex_code, yob, NULL, total - coalesce(reported, 0)
    FROM valid LEFT JOIN state_sums USING (nm_label, sex_code, yob)
    WHERE feed = 'national' AND total > coalesce(reported, 0)
)
SELECT nm_code, nm_label, sex_code, yob, st_abbr, total::BIGINT AS total
FROM facts JOIN codes USING (nm_label)

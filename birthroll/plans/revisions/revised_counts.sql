-- The state counts after each key's latest revision.
WITH latest AS (
    SELECT * FROM count_revisions
    QUALIFY row_number() OVER (
        PARTITION BY nm_label, sex_code, yob, st_abbr ORDER BY issued_at DESC, revision_id DESC
    ) = 1
),
merged AS (
    SELECT nm_label, sex_code, yob, st_abbr, total, revision_id FROM latest WHERE total IS NOT NULL
    UNION ALL
    SELECT counts.*, NULL
    FROM state_counts AS counts ANTI JOIN latest
        ON counts.nm_label IS NOT DISTINCT FROM latest.nm_label
        AND counts.sex_code IS NOT DISTINCT FROM latest.sex_code
        AND counts.yob IS NOT DISTINCT FROM latest.yob
        AND counts.st_abbr IS NOT DISTINCT FROM latest.st_abbr
)
SELECT * FROM merged

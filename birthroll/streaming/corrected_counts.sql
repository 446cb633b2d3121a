-- The latest revision of each key that it does not withdraw.
WITH latest AS (
    SELECT * FROM count_revisions
    QUALIFY row_number() OVER (
        PARTITION BY nm_label, sex_code, yob, st_abbr ORDER BY issued_at DESC, revision_id DESC
    ) = 1
)
SELECT nm_label, sex_code, yob, st_abbr, total, revision_id, issued_at
FROM latest
WHERE total IS NOT NULL

-- The residuals that the revisions change.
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
),
old_sums AS (
    SELECT nm_label, sex_code, yob, sum(total) AS old_sum FROM state_counts GROUP BY ALL
),
new_sums AS (
    SELECT nm_label, sex_code, yob, sum(total) AS new_sum FROM merged GROUP BY ALL
)
SELECT nm_label, sex_code, yob,
    sum(greatest(total - coalesce(old_sum, 0), 0))::BIGINT AS old_residual,
    sum(greatest(total - coalesce(new_sum, 0), 0))::BIGINT AS new_residual
FROM national_counts
LEFT JOIN old_sums USING (nm_label, sex_code, yob)
LEFT JOIN new_sums USING (nm_label, sex_code, yob)
WHERE nm_label IS NOT NULL AND sex_code IS NOT NULL AND yob IS NOT NULL AND total IS NOT NULL
GROUP BY nm_label, sex_code, yob
HAVING old_residual <> new_residual

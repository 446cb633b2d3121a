-- The state counts that differ between the stored star and the feed.
WITH stored_sums AS (
    SELECT nm_label, sex_code, yob, st_abbr, sum(total)::BIGINT AS old_total
    FROM registries JOIN first_names USING (nm_code)
    WHERE st_abbr IS NOT NULL
    GROUP BY ALL
),
feed_sums AS (
    SELECT nm_label, sex_code, yob, st_abbr, sum(total)::BIGINT AS new_total
    FROM state_counts
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    if(old_total IS NULL, 'added', if(new_total IS NULL, 'removed', 'changed')) AS outcome
FROM stored_sums FULL JOIN feed_sums USING (nm_label, sex_code, yob, st_abbr)
WHERE old_total IS DISTINCT FROM new_total

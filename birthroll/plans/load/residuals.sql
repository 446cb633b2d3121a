-- The excess of each national row over the states' sum.
WITH state_sums AS (
    SELECT nm_label, sex_code, yob, sum(total) AS reported FROM state_counts GROUP BY ALL
)
SELECT nm_label, sex_code, yob, (total - coalesce(reported, 0))::BIGINT AS diff
FROM national_counts LEFT JOIN state_sums USING (nm_label, sex_code, yob)
WHERE total > coalesce(reported, 0)

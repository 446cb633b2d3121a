-- The state sum and the residual of each key that has a residual.
WITH state_sums AS (
    SELECT nm_label, sex_code, yob, sum(total) AS reported FROM state_counts GROUP BY ALL
)
SELECT nm_label, sex_code, yob, coalesce(reported, 0)::BIGINT AS state_total,
    sum(total - coalesce(reported, 0))::BIGINT AS residual
FROM (SELECT * FROM national_counts WHERE COLUMNS(*) IS NOT NULL)
LEFT JOIN state_sums USING (nm_label, sex_code, yob)
WHERE total > coalesce(reported, 0)
GROUP BY ALL

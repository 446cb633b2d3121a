-- Each national row beside the sum of the states.
WITH state_sums AS (
    SELECT nm_label, sex_code, yob, sum(total)::BIGINT AS state_total FROM state_counts GROUP BY ALL
)
SELECT * FROM national_counts LEFT JOIN state_sums USING (nm_label, sex_code, yob)

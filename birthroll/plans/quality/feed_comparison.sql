-- Both feeds' sums per key, and how they compare.
WITH parsed AS (
    SELECT true AS is_national, nm_label, sex_code, yob, NULL AS st_abbr, total FROM national_counts
    UNION ALL
    SELECT false, nm_label, sex_code, yob, st_abbr, total FROM state_counts
)
SELECT nm_label, sex_code, yob,
    (sum(total) FILTER (is_national))::BIGINT AS national_total,
    (sum(total) FILTER (NOT is_national))::BIGINT AS state_total,
    CASE
        WHEN state_total IS NULL THEN 'national_only'
        WHEN national_total IS NULL THEN 'state_only'
        WHEN national_total > state_total THEN 'residual'
        WHEN national_total = state_total THEN 'balanced'
        ELSE 'states_exceed'
    END AS outcome
FROM parsed
WHERE nm_label IS NOT NULL AND sex_code IS NOT NULL AND yob IS NOT NULL AND total IS NOT NULL
GROUP BY nm_label, sex_code, yob

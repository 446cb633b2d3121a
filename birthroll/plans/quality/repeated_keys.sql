-- The keys that a feed delivers more than once.
WITH parsed AS (
    SELECT true AS is_national, nm_label, sex_code, yob, NULL AS st_abbr, total FROM national_counts
    UNION ALL
    SELECT false, nm_label, sex_code, yob, st_abbr, total FROM state_counts
)
SELECT if(is_national, 'national', 'state') AS feed, nm_label, sex_code, yob, st_abbr,
    count(*) AS n_rows, count(DISTINCT total) AS n_totals, sum(total)::BIGINT AS sum_total
FROM parsed
GROUP BY ALL
HAVING count(*) > 1

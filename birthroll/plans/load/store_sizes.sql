-- What a populated and a fresh store hold after a load in keep mode.
WITH parsed AS (
    SELECT true AS is_national, nm_label, sex_code, yob, NULL AS st_abbr, total FROM national_counts
    UNION ALL
    SELECT false, nm_label, sex_code, yob, st_abbr, total FROM state_counts
),
valid AS (
    SELECT * FROM parsed
    WHERE length(nm_label) BETWEEN 1 AND 20 AND sex_code IN ('F', 'M')
        AND yob IS NOT NULL AND total IS NOT NULL
        AND (st_abbr IS NULL OR st_abbr IN (SELECT st_abbr FROM states))
),
state_sums AS (
    SELECT nm_label, sex_code, yob, sum(total) AS reported FROM valid WHERE NOT is_national
    GROUP BY ALL
),
facts AS (
    SELECT nm_label, sex_code, yob, st_abbr, total FROM valid WHERE NOT is_national
    UNION ALL
    SELECT nm_label, sex_code, yob, NULL, total - coalesce(reported, 0)
    FROM valid LEFT JOIN state_sums USING (nm_label, sex_code, yob)
    WHERE is_national AND total > coalesce(reported, 0)
),
loaded AS (
    SELECT 'loaded' AS outcome, (SELECT count(DISTINCT nm_label) FROM valid) AS n_names,
        (SELECT count(*) FROM states) AS n_states, count(*) AS n_facts,
        coalesce(sum(total), 0)::BIGINT AS sum_total
    FROM facts
),
skipped AS (
    SELECT 'skipped', (SELECT count(*) FROM first_names), (SELECT count(*) FROM states), count(*),
        coalesce(sum(total), 0)::BIGINT
    FROM registries
)
SELECT 'fresh' AS store_name, * FROM loaded
UNION ALL
SELECT 'existing', * FROM loaded WHERE NOT EXISTS (FROM first_names)
UNION ALL
SELECT 'existing', * FROM skipped WHERE EXISTS (FROM first_names)

-- The four reports on a full load of the parsed feeds.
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
girls AS (
    SELECT st_abbr, nm_label, sum(total)::DOUBLE AS amount,
        sum(sum(total)) OVER (PARTITION BY st_abbr) AS all_girls
    FROM facts
    WHERE sex_code = 'F' AND st_abbr IS NOT NULL
    GROUP BY st_abbr, nm_label
),
mapped AS (
    SELECT * FROM girls WHERE nm_label = 'Alexa' AND st_abbr <> 'DC'
)
SELECT 'count' AS report, st_abbr AS item, 'F' AS detail, amount FROM mapped
UNION ALL
SELECT 'share', st_abbr, 'F', amount / nullif(all_girls, 0) FROM mapped
UNION ALL
(SELECT 'listing', st_abbr, nm_label, amount FROM girls ORDER BY 2, 4 DESC, 3 LIMIT 10)
UNION ALL
SELECT 'trend', yob::VARCHAR, sex_code, sum(total)::DOUBLE
FROM facts
WHERE nm_label = 'Alexa' AND yob >= 1880
GROUP BY yob, sex_code

-- The four reports on the stored star, with counts and trends narrowed to 32 bits.
WITH facts AS (
    SELECT * FROM registries LEFT JOIN first_names USING (nm_code)
),
girls AS (
    SELECT st_abbr, nm_label, sum(total) AS births,
        sum(sum(total)) OVER (PARTITION BY st_abbr) AS all_girls
    FROM facts JOIN states USING (st_abbr)
    WHERE sex_code = 'F'
    GROUP BY st_abbr, nm_label
),
mapped AS (
    SELECT * FROM girls WHERE nm_label = 'Alexa' AND st_abbr <> 'DC'
)
SELECT 'count' AS report, st_abbr AS item, 'F' AS detail, try_cast(births AS INT)::DOUBLE AS amount
FROM mapped
UNION ALL
SELECT 'share', st_abbr, 'F', births / nullif(all_girls, 0) FROM mapped
UNION ALL
(
    SELECT 'listing', st_abbr, nm_label, births::DOUBLE FROM girls WHERE nm_label IS NOT NULL
    ORDER BY 2, 4 DESC, 3 LIMIT 10
)
UNION ALL
SELECT 'trend', yob::VARCHAR, sex_code, try_cast(sum(total) AS INT)::DOUBLE
FROM facts
WHERE nm_label = 'Alexa' AND yob >= 1880
GROUP BY yob, sex_code

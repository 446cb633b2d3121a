-- The ten names with the greatest lift in each state and sex.
WITH totals AS (
    SELECT nm_label, sex_code, st_abbr, sum(total)::BIGINT AS total
    FROM registries JOIN first_names USING (nm_code) JOIN states USING (st_abbr)
    WHERE total > 0
    GROUP BY ALL
),
lifted AS (
    SELECT *, sum(total) OVER (PARTITION BY sex_code, nm_label) AS everywhere,
        (total / sum(total) OVER (PARTITION BY sex_code, st_abbr))
            / (everywhere / sum(total) OVER (PARTITION BY sex_code)) AS lift
    FROM totals
)
SELECT st_abbr, sex_code, (row_number() OVER ranking)::INTEGER AS place, nm_label, total, lift
FROM lifted
WHERE total >= 50
WINDOW ranking AS (
    PARTITION BY st_abbr, sex_code ORDER BY (total::HUGEINT << 84) // everywhere DESC, nm_label
)
QUALIFY place <= 10

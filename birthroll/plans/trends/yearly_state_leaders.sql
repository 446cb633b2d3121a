-- The ten most given names of each state and sex, per year and overall.
WITH yearly AS (
    SELECT st_abbr, sex_code, yob, nm_label, sum(total)::BIGINT AS total
    FROM registries JOIN first_names USING (nm_code) JOIN states USING (st_abbr)
    WHERE total > 0
    GROUP BY ALL
),
totals AS (
    SELECT st_abbr, sex_code, yob, nm_label, sum(total)::BIGINT AS total
    FROM yearly
    GROUP BY st_abbr, sex_code, nm_label, ROLLUP (yob)
)
SELECT st_abbr, sex_code, yob, (row_number() OVER ranking)::INTEGER AS place, nm_label, total
FROM totals
WINDOW ranking AS (PARTITION BY st_abbr, sex_code, yob ORDER BY total DESC, nm_label)
QUALIFY place <= 10

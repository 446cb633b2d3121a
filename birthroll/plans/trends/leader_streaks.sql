-- The runs of consecutive years in which a name is among a state's top ten.
WITH yearly AS (
    SELECT st_abbr, sex_code, yob, nm_label, sum(total)::BIGINT AS total
    FROM registries JOIN first_names USING (nm_code) JOIN states USING (st_abbr)
    WHERE total > 0
    GROUP BY ALL
),
leaders AS (
    SELECT *, rank() OVER (PARTITION BY st_abbr, sex_code, yob ORDER BY total DESC) AS name_rank
    FROM yearly
    QUALIFY name_rank <= 10
),
runs AS (
    SELECT *, yob - row_number() OVER (PARTITION BY st_abbr, sex_code, nm_label ORDER BY yob) AS run
    FROM leaders
)
SELECT st_abbr, sex_code, nm_label, min(yob) AS first_yob, max(yob) AS last_yob,
    min(name_rank)::INTEGER AS best_rank, sum(total)::BIGINT AS total
FROM runs
GROUP BY st_abbr, sex_code, nm_label, run

-- Every name's yearly total, share and rank.
WITH yearly AS (
    SELECT nm_label, sex_code, yob, sum(total)::BIGINT AS total
    FROM registries JOIN first_names USING (nm_code)
    WHERE yob >= 1880
    GROUP BY ALL
)
SELECT *, total / nullif(sum(total) OVER (PARTITION BY sex_code, yob), 0) AS share,
    rank() OVER (PARTITION BY sex_code, yob ORDER BY total DESC) AS name_rank
FROM yearly

-- Where each name was first given and how fast other states followed.
WITH yearly AS (
    SELECT st_abbr, sex_code, yob, nm_label, sum(total)::BIGINT AS total
    FROM registries JOIN first_names USING (nm_code) JOIN states USING (st_abbr)
    WHERE total > 0
    GROUP BY ALL
),
adoptions AS (
    SELECT * FROM yearly QUALIFY yob = min(yob) OVER (PARTITION BY nm_label, sex_code, st_abbr)
)
SELECT nm_label, sex_code, min(yob) AS first_yob,
    first(st_abbr ORDER BY yob, total DESC, st_abbr) AS origin_state,
    count(*)::INTEGER AS n_states,
    list(yob::INTEGER ORDER BY yob)[10] - min(yob) AS years_to_ten,
    (sum(yob) - count(*) * min(yob)) / count(*) AS mean_delay
FROM adoptions
GROUP BY nm_label, sex_code

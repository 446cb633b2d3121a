-- Moran's I of each name's shares over the states that have an outline.
WITH points AS (
    SELECT DISTINCT st_abbr, lon, lat
    FROM state_outlines JOIN states ON region_name = lower(st_name)
),
neighbours AS (
    SELECT here.st_abbr, there.st_abbr AS neighbour
    FROM points AS here JOIN points AS there USING (lon, lat)
    WHERE here.st_abbr <> there.st_abbr
    GROUP BY ALL
    HAVING count(*) >= 2
),
totals AS (
    SELECT nm_label, sex_code, st_abbr, sum(total)::BIGINT AS total
    FROM registries JOIN first_names USING (nm_code) JOIN states USING (st_abbr)
    WHERE total > 0 AND sex_code IN ('F', 'M') AND st_abbr IN (SELECT st_abbr FROM points)
    GROUP BY ALL
),
shares AS (
    SELECT nm_label, sex_code, st_abbr, coalesce(total, 0) / all_births AS x,
        x - avg(x) OVER (PARTITION BY nm_label, sex_code) AS z
    FROM (SELECT DISTINCT nm_label, sex_code FROM totals)
    JOIN (SELECT sex_code, st_abbr, sum(total) AS all_births FROM totals GROUP BY ALL)
        USING (sex_code)
    LEFT JOIN totals USING (nm_label, sex_code, st_abbr)
),
across AS (
    SELECT here.nm_label, here.sex_code, avg(here.z * there.z) AS mean_product
    FROM shares AS here JOIN neighbours USING (st_abbr) JOIN shares AS there
        ON there.st_abbr = neighbour
        AND there.nm_label = here.nm_label AND there.sex_code = here.sex_code
    GROUP BY ALL
)
SELECT nm_label, sex_code, (count(*) FILTER (x > 0))::INTEGER AS n_states,
    if(min(x) < max(x), any_value(mean_product) / avg(z * z), NULL) AS morans_i
FROM shares LEFT JOIN across USING (nm_label, sex_code)
GROUP BY nm_label, sex_code

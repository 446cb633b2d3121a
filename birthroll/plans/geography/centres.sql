-- The birth-weighted centre of each name per decade.
WITH middles AS (
    SELECT st_abbr, (min(lon) + max(lon)) / 2 AS lon, (min(lat) + max(lat)) / 2 AS lat
    FROM state_outlines JOIN states ON region_name = lower(st_name)
    GROUP BY st_abbr
)
SELECT nm_label, sex_code, (floor(yob / 10) * 10)::INTEGER AS decade, sum(total)::BIGINT AS total,
    sum(lon * total) / sum(total) AS lon, sum(lat * total) / sum(total) AS lat
FROM registries JOIN first_names USING (nm_code) JOIN middles USING (st_abbr)
WHERE total > 0
GROUP BY nm_label, sex_code, decade

-- The births of girls named Alexa on every outline vertex, with fill and legend.
WITH counted AS (
    SELECT lower(st_name) AS region_name, TRY_CAST(sum(total) AS INTEGER) AS total
    FROM registries JOIN first_names USING (nm_code) JOIN states USING (st_abbr)
    WHERE nm_label = 'Alexa' AND sex_code = 'F' AND st_abbr <> 'DC'
    GROUP BY 1
),
drawn AS (
    SELECT *, min(total::DOUBLE) OVER () AS lowest, max(total::DOUBLE) OVER () AS highest
    FROM state_outlines LEFT JOIN counted USING (region_name)
)
SELECT vertex_no, ring_id, lon, lat, region_name AS state, total,
    if(total IS NOT NULL AND lowest = highest, 0.5, (total - lowest) / (highest - lowest)) AS fill,
    replace(format('{:,}', total), ',', '.') AS legend
FROM drawn

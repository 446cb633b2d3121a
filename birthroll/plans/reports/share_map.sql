-- Alexa's share of each state's girls on every outline vertex, with fill and legend.
WITH shares AS (
    SELECT lower(st_name) AS region_name,
        sum(total) FILTER (nm_label = 'Alexa') / nullif(sum(total), 0) AS prop
    FROM registries LEFT JOIN first_names USING (nm_code) JOIN states USING (st_abbr)
    WHERE sex_code = 'F' AND st_abbr <> 'DC'
    GROUP BY 1
),
drawn AS (
    SELECT *, min(prop) OVER () AS lowest, max(prop) OVER () AS highest
    FROM state_outlines LEFT JOIN shares USING (region_name)
)
SELECT vertex_no, ring_id, lon, lat, region_name AS state, prop,
    if(prop IS NOT NULL AND lowest = highest, 0.5, (prop - lowest) / (highest - lowest)) AS fill,
    translate(format('{:,.6f}', round_even(prop::VARCHAR::DECIMAL(38, 22), 6)::DOUBLE), ',.', '.,')
        AS legend
FROM drawn

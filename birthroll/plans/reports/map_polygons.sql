-- Each polygon with its vertices in order, and Alexa's count and share in its state.
WITH girls AS (
    SELECT lower(st_name) AS region_name, sum(total) FILTER (nm_label = 'Alexa') AS named,
        sum(total) AS all_girls
    FROM registries LEFT JOIN first_names USING (nm_code) JOIN states USING (st_abbr)
    WHERE sex_code = 'F' AND st_abbr <> 'DC'
    GROUP BY 1
),
rings AS (
    SELECT ring_id, region_name, (row_number() OVER (ORDER BY min(vertex_no)))::INT AS draw_order,
        list(lon ORDER BY vertex_no) AS lons, list(lat ORDER BY vertex_no) AS lats
    FROM state_outlines
    GROUP BY ring_id, region_name
)
SELECT ring_id, region_name AS state, draw_order, lons, lats, try_cast(named AS INT) AS total,
    named / nullif(all_girls, 0) AS prop
FROM rings LEFT JOIN girls USING (region_name)

-- The count, share and fill values of every name in every state but DC.
WITH totals AS (
    SELECT nm_label, sex_code, st_abbr, sum(total)::BIGINT AS total,
        sum(total) / nullif(sum(sum(total)) OVER (PARTITION BY sex_code, st_abbr), 0) AS prop,
        lower(st_name) IN (SELECT region_name FROM state_outlines) AS drawn
    FROM registries LEFT JOIN first_names USING (nm_code) JOIN states USING (st_abbr)
    WHERE st_abbr <> 'DC'
    GROUP BY nm_label, sex_code, st_abbr, st_name
),
ranges AS (
    SELECT nm_label, sex_code, drawn, min(total) AS least_total, max(total) AS most_total,
        min(prop) AS least_prop, max(prop) AS most_prop
    FROM totals
    WHERE drawn
    GROUP BY ALL
)
SELECT nm_label, sex_code, st_abbr, total, prop,
    if(least_total = most_total, 0.5, (total - least_total) / (most_total - least_total))
        AS total_fill,
    if(prop = least_prop AND prop = most_prop, 0.5, (prop - least_prop) / (most_prop - least_prop))
        AS prop_fill
FROM totals LEFT JOIN ranges USING (nm_label, sex_code, drawn)
WHERE nm_label IS NOT NULL

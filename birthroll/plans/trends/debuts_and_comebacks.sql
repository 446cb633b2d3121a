-- Each name's first year, and its returns after ten or more years.
WITH yearly AS (
    SELECT nm_label, sex_code, yob, sum(total)::BIGINT AS total
    FROM registries JOIN first_names USING (nm_code)
    WHERE total > 0
    GROUP BY ALL
),
steps AS (
    SELECT *, lag(yob) OVER (PARTITION BY nm_label, sex_code ORDER BY yob) AS previous_yob
    FROM yearly
)
SELECT nm_label, sex_code, yob, if(previous_yob IS NULL, 'debut', 'comeback') AS kind,
    previous_yob, total
FROM steps
WHERE previous_yob IS NULL OR yob::INTEGER - previous_yob >= 11

-- Gap-filled series with a five-year moving mean and yearly growth.
WITH yearly AS (
    SELECT nm_label, sex_code, yob, sum(total)::BIGINT AS total
    FROM registries JOIN first_names USING (nm_code)
    WHERE total > 0
    GROUP BY ALL
),
spans AS (
    SELECT nm_label, sex_code, unnest(generate_series(min(yob), max(yob)))::SMALLINT AS yob
    FROM yearly
    GROUP BY nm_label, sex_code
),
filled AS (
    SELECT nm_label, sex_code, yob, coalesce(total, 0) AS total
    FROM spans LEFT JOIN yearly USING (nm_label, sex_code, yob)
)
SELECT *, avg(total) OVER (series ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING) AS smoothed,
    total - lag(total) OVER series AS growth
FROM filled
WINDOW series AS (PARTITION BY nm_label, sex_code ORDER BY yob)

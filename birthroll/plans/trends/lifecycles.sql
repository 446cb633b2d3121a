-- The first and last use, peak, quartile years and longest gap of every name.
WITH yearly AS (
    SELECT nm_label, sex_code, yob, sum(total)::BIGINT AS total
    FROM registries JOIN first_names USING (nm_code)
    WHERE total > 0
    GROUP BY ALL
),
running AS (
    SELECT *, sum(total) OVER (PARTITION BY nm_label, sex_code) AS overall,
        sum(total) OVER series AS so_far, yob::INTEGER - lag(yob) OVER series - 1 AS gap
    FROM yearly
    WINDOW series AS (PARTITION BY nm_label, sex_code ORDER BY yob)
)
SELECT nm_label, sex_code, sum(total)::BIGINT AS total, min(yob) AS first_yob, max(yob) AS last_yob,
    count(*)::INTEGER AS n_years, first(yob ORDER BY running.total DESC, yob) AS peak_yob,
    max(total) AS peak_total,
    min(yob) FILTER (4 * so_far >= overall) AS q1_yob,
    min(yob) FILTER (2 * so_far >= overall) AS median_yob,
    min(yob) FILTER (4 * so_far >= 3 * overall) AS q3_yob,
    coalesce(max(gap), 0) AS longest_gap
FROM running
GROUP BY nm_label, sex_code

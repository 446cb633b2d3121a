-- The entropy and concentration of names per state, sex and year.
WITH totals AS (
    SELECT st_abbr, sex_code, yob, nm_code, sum(total) AS births
    FROM registries JOIN states USING (st_abbr)
    WHERE total > 0
    GROUP BY ALL
),
ranked AS (
    SELECT *, sum(births) OVER (PARTITION BY st_abbr, sex_code, yob) AS all_births,
        row_number() OVER largest_first AS place, sum(births) OVER largest_first AS so_far
    FROM totals
    WINDOW largest_first AS (PARTITION BY st_abbr, sex_code, yob ORDER BY births DESC, nm_code)
)
SELECT st_abbr, sex_code, yob, count(*) AS n_names, sum(births)::BIGINT AS total,
    0 - sum(births / all_births * log2(births / all_births)) AS entropy,
    sum(births) FILTER (place <= 10) / sum(births) AS top_ten_share,
    min(place) FILTER (2 * so_far >= all_births) AS names_for_half
FROM ranked
GROUP BY st_abbr, sex_code, yob

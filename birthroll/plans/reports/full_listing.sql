-- All totals of girls' names, numbered by state and then by descending total.
WITH totals AS (
    SELECT st_abbr, nm_label, sum(total)::BIGINT AS total
    FROM registries JOIN first_names USING (nm_code) JOIN states USING (st_abbr)
    WHERE sex_code = 'F'
    GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY st_abbr, total DESC, nm_label) AS place FROM totals

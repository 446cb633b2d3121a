-- The ten most given names of each state and sex in the state feed.
WITH totals AS (
    SELECT st_abbr, sex_code, nm_label, sum(total)::BIGINT AS total
    FROM state_counts JOIN states USING (st_abbr)
    WHERE nm_label IS NOT NULL AND total IS NOT NULL AND sex_code IN ('F', 'M')
    GROUP BY ALL
)
SELECT st_abbr, sex_code, (row_number() OVER ranking)::INTEGER AS place, nm_label, total
FROM totals
WINDOW ranking AS (PARTITION BY st_abbr, sex_code ORDER BY total DESC, nm_label)
QUALIFY place <= 10

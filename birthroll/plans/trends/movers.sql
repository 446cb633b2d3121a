-- Each year's ten greatest rises and falls in rank among the leading thousand.
WITH yearly AS (
    SELECT nm_label, sex_code, yob, sum(total)::BIGINT AS total
    FROM registries JOIN first_names USING (nm_code)
    WHERE total > 0
    GROUP BY ALL
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY sex_code, yob ORDER BY total DESC) AS name_rank FROM yearly
),
moves AS (
    SELECT later.*, earlier.name_rank AS previous_rank, previous_rank - later.name_rank AS gain,
        if(gain > 0, 'up', 'down') AS direction
    FROM ranked AS later JOIN ranked AS earlier ON later.nm_label = earlier.nm_label
        AND later.sex_code = earlier.sex_code AND later.yob = earlier.yob::INTEGER + 1
    WHERE gain <> 0 AND least(later.name_rank, earlier.name_rank) <= 1000
)
SELECT sex_code, yob, direction, (row_number() OVER ranking)::INTEGER AS place,
    nm_label, name_rank, previous_rank, gain
FROM moves
WINDOW ranking AS (PARTITION BY sex_code, yob, direction ORDER BY abs(gain) DESC, nm_label)
QUALIFY place <= 10

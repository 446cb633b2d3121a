-- Each name's births by sex per decade, and its changes of majority.
WITH decades AS (
    SELECT nm_label, (floor(yob / 10) * 10)::INTEGER AS decade,
        sum(if(sex_code = 'F', total, 0))::BIGINT AS female,
        sum(if(sex_code = 'M', total, 0))::BIGINT AS male,
        female / (female + male) AS female_share,
        CASE WHEN female > male THEN 'F' WHEN male > female THEN 'M' END AS majority
    FROM registries JOIN first_names USING (nm_code)
    WHERE total > 0 AND sex_code IN ('F', 'M')
    GROUP BY nm_label, decade
)
SELECT *, coalesce(majority <> lag(majority IGNORE NULLS) OVER series, false) AS flipped
FROM decades
WINDOW series AS (PARTITION BY nm_label ORDER BY decade)

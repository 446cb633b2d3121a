-- The connected groups of states in which a name is given, per decade.
WITH RECURSIVE points AS (
    SELECT DISTINCT st_abbr, lon, lat
    FROM state_outlines JOIN states ON region_name = lower(st_name)
),
neighbours AS (
    SELECT here.st_abbr, there.st_abbr AS neighbour
    FROM points AS here JOIN points AS there USING (lon, lat)
    WHERE here.st_abbr <> there.st_abbr
    GROUP BY ALL
    HAVING count(*) >= 2
),
totals AS (
    SELECT nm_label, sex_code, (floor(yob / 10) * 10)::INTEGER AS decade, st_abbr,
        sum(total) AS births
    FROM registries JOIN first_names USING (nm_code) JOIN states USING (st_abbr)
    WHERE total > 0
    GROUP BY ALL
),
reached AS (
    SELECT nm_label, sex_code, decade, st_abbr, st_abbr AS origin FROM totals
    UNION
    SELECT totals.nm_label, totals.sex_code, totals.decade, totals.st_abbr, origin
    FROM reached JOIN neighbours USING (st_abbr) JOIN totals
        ON totals.st_abbr = neighbour AND totals.nm_label = reached.nm_label
        AND totals.sex_code = reached.sex_code AND totals.decade = reached.decade
    WHERE origin < neighbour
),
members AS (
    SELECT nm_label, sex_code, decade, st_abbr, min(origin) AS first_state FROM reached GROUP BY ALL
)
SELECT nm_label, sex_code, decade, first_state, count(*)::INTEGER AS n_states,
    sum(births)::BIGINT AS total
FROM members JOIN totals USING (nm_label, sex_code, decade, st_abbr)
GROUP BY ALL

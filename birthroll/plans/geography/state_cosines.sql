-- The cosine of each two states' births by name, per decade.
WITH totals AS (
    SELECT (floor(yob / 10) * 10)::INTEGER AS decade, st_abbr, nm_code, sex_code,
        sum(total)::DOUBLE AS births
    FROM registries JOIN states USING (st_abbr)
    WHERE total > 0
    GROUP BY ALL
),
norms AS (
    SELECT decade, st_abbr, sqrt(sum(births * births)) AS norm FROM totals GROUP BY ALL
),
pairs AS (
    SELECT decade, a.st_abbr AS state_a, b.st_abbr AS state_b, a.norm * b.norm AS norms
    FROM norms AS a JOIN norms AS b USING (decade)
    WHERE a.st_abbr < b.st_abbr
),
products AS (
    SELECT decade, a.st_abbr AS state_a, b.st_abbr AS state_b, count(*) AS n_shared,
        sum(a.births * b.births) AS dot
    FROM totals AS a JOIN totals AS b USING (decade, nm_code, sex_code)
    GROUP BY ALL
)
SELECT decade, state_a, state_b, coalesce(n_shared, 0) AS n_shared,
    coalesce(dot, 0) / norms AS similarity
FROM pairs LEFT JOIN products USING (decade, state_a, state_b)

-- The states that lack a sex and year which most states report.
WITH reported AS (
    SELECT DISTINCT st_abbr, sex_code, yob FROM state_counts JOIN states USING (st_abbr)
    WHERE sex_code IN ('F', 'M') AND yob IS NOT NULL
),
due AS (
    SELECT unnest((SELECT list(st_abbr) FROM states)) AS st_abbr, *
    FROM (SELECT sex_code, yob, count(*) AS reporting_states FROM reported GROUP BY ALL)
    WHERE reporting_states > (SELECT count(*) / 2 FROM states)
)
SELECT * FROM due ANTI JOIN reported USING (st_abbr, sex_code, yob)

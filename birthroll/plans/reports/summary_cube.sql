-- Births and distinct names by every subset of state, sex and year.
SELECT grouping(st_abbr) = 0 AS by_state, grouping(sex_code) = 0 AS by_sex,
    grouping(yob) = 0 AS by_year, st_abbr, sex_code, yob,
    sum(total)::BIGINT AS total, count(DISTINCT nm_code) AS n_names
FROM registries
GROUP BY CUBE (st_abbr, sex_code, yob)
HAVING count(*) > 0

-- The births and names without a state, per year and sex.
SELECT yob, sex_code, sum(total)::BIGINT AS total,
    coalesce(sum(total) FILTER (st_abbr IS NULL), 0)::BIGINT AS unattributed,
    unattributed / nullif(sum(total), 0) AS share,
    count(DISTINCT nm_code) AS n_names,
    n_names - count(DISTINCT nm_code) FILTER (st_abbr IS NOT NULL) AS n_stateless_names
FROM registries
GROUP BY yob, sex_code

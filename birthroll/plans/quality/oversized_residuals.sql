-- Residuals of more than four births per silent state.
SELECT nm_code, sex_code, yob,
    coalesce(sum(total) FILTER (st_abbr IS NULL), 0)::BIGINT AS residual,
    any_value(n_states) - count(DISTINCT st_abbr) FILTER (st_name IS NOT NULL) AS silent_states,
    residual - 4 * silent_states AS excess
FROM (SELECT *, (SELECT count(*) FROM states) AS n_states FROM registries)
LEFT JOIN states USING (st_abbr)
WHERE yob >= 1910
GROUP BY nm_code, sex_code, yob
HAVING excess > 0

-- The births of all girls in each state but DC.
SELECT lower(st_name) AS state, sum(total)::BIGINT AS total
FROM registries JOIN states USING (st_abbr)
WHERE sex_code = 'F' AND st_abbr <> 'DC'
GROUP BY 1

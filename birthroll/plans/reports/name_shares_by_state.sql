-- Alexa's share of the girls in each state but DC where the name is given.
SELECT lower(st_name) AS state,
    sum(total) FILTER (nm_label = 'Alexa') / nullif(sum(total), 0) AS prop
FROM registries LEFT JOIN first_names USING (nm_code) JOIN states USING (st_abbr)
WHERE sex_code = 'F' AND st_abbr <> 'DC'
GROUP BY 1
HAVING bool_or(nm_label = 'Alexa')

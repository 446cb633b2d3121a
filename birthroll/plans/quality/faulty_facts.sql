-- Each fact once per foreign key or sex rule that it breaks.
SELECT 'name_fk' AS rule_name, * FROM registries ANTI JOIN first_names USING (nm_code)
UNION ALL
SELECT 'state_fk', * FROM registries ANTI JOIN states USING (st_abbr) WHERE st_abbr IS NOT NULL
UNION ALL
SELECT 'sex_chk', * FROM registries WHERE sex_code NOT IN ('F', 'M')

-- The facts whose state is given but not in the dimension.
SELECT * FROM registries ANTI JOIN states USING (st_abbr) WHERE st_abbr IS NOT NULL

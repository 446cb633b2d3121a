-- The facts whose sex is neither F nor M.
SELECT * FROM registries WHERE sex_code NOT IN ('F', 'M')

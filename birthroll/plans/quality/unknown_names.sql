-- The facts whose name code is not in the dimension.
SELECT * FROM registries ANTI JOIN first_names USING (nm_code)

-- Each fact as a tab-separated line and as read back, for two null markers.
WITH marked AS (
    SELECT unnest(['', 'NULL']) AS null_token, *, list_transform(
        [nm_code::VARCHAR, sex_code, yob::VARCHAR, st_abbr, total::VARCHAR],
        lambda text: text.replace('\', '\\')
            .replace(chr(9), '\t').replace(chr(10), '\n').replace(chr(13), '\r')
    ) AS fields
    FROM registries
)
SELECT null_token,
    array_to_string(list_transform(fields, lambda text: coalesce(text, null_token)), chr(9))
        AS record_text,
    nm_code, nullif(sex_code, null_token) AS sex_code, yob,
    nullif(st_abbr, null_token) AS st_abbr, total
FROM marked

-- The typed rows of all national files.
WITH cut AS (
    SELECT *, starts_with(file_name, 'yob') AS is_national, list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda cell: nullif(if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell), '')
    ) AS cells
    FROM feed_lines
    WHERE trim(line_text, ' ') <> ''
),
fields AS (
    SELECT folder, file_name, line_no, line_text, is_national,
        if(is_national, cells[1], cells[4]) AS nm_label,
        cells[2] AS sex_code,
        if(is_national, regexp_extract(file_name, '(?s).+([0-9]{4}).+', 1), cells[3]) AS yob_text,
        if(is_national, NULL, cells[1]) AS st_abbr,
        if(is_national, cells[3], cells[5]) AS total_text
    FROM cut
),
parsed AS (
    SELECT *,
        TRY_CAST(regexp_extract(yob_text, '^ *([+-]?[0-9]+) *$', 1) AS SMALLINT) AS yob,
        TRY_CAST(regexp_extract(total_text, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS total
    FROM fields
)
SELECT folder, file_name, nm_label, sex_code, yob, total FROM parsed WHERE is_national

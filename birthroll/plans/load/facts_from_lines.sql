-- The labelled facts of a full load of the raw lines.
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
),
valid AS (
    SELECT * FROM parsed
    WHERE length(nm_label) BETWEEN 1 AND 20 AND sex_code IN ('F', 'M')
        AND yob IS NOT NULL AND total IS NOT NULL
        AND (st_abbr IS NULL OR st_abbr IN (SELECT st_abbr FROM states))
),
codes AS (
    SELECT nm_label, row_number() OVER (ORDER BY nm_label) AS nm_code
    FROM (SELECT DISTINCT nm_label FROM valid)
),
state_sums AS (
    SELECT nm_label, sex_code, yob, sum(total) AS reported FROM valid WHERE NOT is_national
    GROUP BY ALL
),
facts AS (
    SELECT nm_label, sex_code, yob, st_abbr, total FROM valid WHERE NOT is_national
    UNION ALL
    SELECT nm_label, sex_code, yob, NULL, total - coalesce(reported, 0)
    FROM valid LEFT JOIN state_sums USING (nm_label, sex_code, yob)
    WHERE is_national AND total > coalesce(reported, 0)
)
SELECT nm_code, nm_label, sex_code, yob, st_abbr, total::BIGINT AS total
FROM facts JOIN codes USING (nm_label)

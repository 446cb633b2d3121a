-- Pairs of labels one edit apart: they agree on both sides of one hole.
WITH spellings AS (
    SELECT nm_label, coalesce(sum(total) FILTER (total > 0), 0)::BIGINT AS total
    FROM first_names LEFT JOIN registries USING (nm_code)
    GROUP BY nm_label
),
holes AS (
    SELECT nm_label, left(nm_label, kept) AS head, substring(nm_label, kept + 1 + cut) AS tail
    FROM (
        SELECT *, unnest(range(length(nm_label) + 1 - cut)) AS kept
        FROM (SELECT nm_label, unnest([0, 1]) AS cut FROM spellings)
    )
),
variants AS (
    SELECT DISTINCT a.nm_label AS label_a, b.nm_label AS label_b
    FROM holes AS a JOIN holes AS b USING (head, tail)
)
SELECT label_a, label_b, a.total AS total_a, b.total AS total_b
FROM variants
JOIN spellings AS a ON a.nm_label = label_a
JOIN spellings AS b ON b.nm_label = label_b
WHERE label_a < label_b

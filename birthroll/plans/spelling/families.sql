-- Each label with the summary of all labels that chains of single edits reach.
WITH RECURSIVE spellings AS (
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
),
reached AS (
    SELECT nm_label, nm_label AS origin FROM spellings
    UNION
    SELECT label_b, origin FROM reached JOIN variants ON label_a = nm_label WHERE origin < label_b
),
members AS (
    SELECT nm_label, min(origin) AS root FROM reached GROUP BY nm_label
)
SELECT nm_label, total,
    first(nm_label) OVER (PARTITION BY root ORDER BY total DESC, nm_label) AS family_label,
    count(*) OVER (PARTITION BY root) AS family_size,
    (sum(total) OVER (PARTITION BY root))::BIGINT AS family_total
FROM spellings JOIN members USING (nm_label)

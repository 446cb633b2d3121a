-- Labels that share a folded form, with the most frequent one of that form.
WITH counted AS (
    SELECT nm_label, nfc_normalize(lower(trim(nm_label, ' '))) AS folded, count(*) AS n_rows
    FROM (SELECT nm_label FROM national_counts UNION ALL SELECT nm_label FROM state_counts)
    GROUP BY nm_label
)
SELECT *, first(nm_label) OVER (PARTITION BY folded ORDER BY n_rows DESC, nm_label) AS usual_label
FROM counted
WHERE folded <> ''
QUALIFY count(*) OVER (PARTITION BY folded) > 1

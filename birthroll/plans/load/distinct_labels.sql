-- The labels of both feeds that the name dimension can hold.
SELECT nm_label
FROM (SELECT nm_label FROM national_counts UNION SELECT nm_label FROM state_counts)
WHERE length(nm_label) BETWEEN 1 AND 20

-- Every state row with its stored name code, if it has one.
SELECT (SELECT min(nm_code) FROM first_names WHERE nm_label = counts.nm_label) AS nm_code, counts.*
FROM state_counts AS counts

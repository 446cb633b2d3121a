-- Dense codes in byte order for the labels of both feeds.
SELECT row_number() OVER (ORDER BY nm_label) AS nm_code, nm_label
FROM (SELECT nm_label FROM national_counts UNION SELECT nm_label FROM state_counts)
WHERE length(nm_label) BETWEEN 1 AND 20

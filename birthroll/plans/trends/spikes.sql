-- The years in which a name has three times its mean of the five years before.
WITH yearly AS (
    SELECT nm_label, sex_code, yob, sum(total)::BIGINT AS total
    FROM registries JOIN first_names USING (nm_code)
    WHERE total > 0
    GROUP BY ALL
),
around AS (
    SELECT own.*,
        sum(if(other.yob::INTEGER - own.yob BETWEEN -5 AND -1, other.total, 0)) AS sum_before,
        sum(if(other.yob::INTEGER - own.yob BETWEEN 1 AND 5, other.total, 0)) AS sum_after
    FROM yearly AS own JOIN yearly AS other USING (nm_label, sex_code)
    GROUP BY ALL
)
SELECT nm_label, sex_code, yob, total, sum_before / 5 AS mean_before, sum_after / 5 AS mean_after
FROM around
WHERE yob >= 1885 AND total >= 20 AND 5 * total >= 3 * sum_before

-- The births per first letter, last letter and length of the name.
WITH plain AS (
    SELECT sex_code, yob, total, lower(trim(nm_label, ' ')) AS letters
    FROM registries JOIN first_names USING (nm_code)
    WHERE total > 0 AND letters <> ''
),
features AS (
    SELECT *, unnest(['first', 'last', 'length']) AS feature,
        unnest([letters[1], letters[-1], length(letters)::VARCHAR]) AS feature_value
    FROM plain
)
SELECT sex_code, yob, feature, feature_value, sum(total)::BIGINT AS total,
    sum(total) / sum(sum(total)) OVER (PARTITION BY sex_code, yob, feature) AS share
FROM features
GROUP BY sex_code, yob, feature, feature_value

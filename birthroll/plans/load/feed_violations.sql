-- The number of feed rows that break each rule, and whether all are zero.
WITH parsed AS (
    SELECT true AS is_national, nm_label, sex_code, yob, NULL AS st_abbr, total FROM national_counts
    UNION ALL
    SELECT false, nm_label, sex_code, yob, st_abbr, total FROM state_counts
),
counted AS (
    SELECT feed, rule_name, count(*) FILTER (is_national IS NOT NULL AND CASE rule_name
        WHEN 'not_null' THEN nm_label IS NULL OR sex_code IS NULL OR yob IS NULL OR total IS NULL
        WHEN 'label_length' THEN length(nm_label) NOT BETWEEN 1 AND 20
        WHEN 'sex_chk' THEN sex_code NOT IN ('F', 'M')
        ELSE st_abbr IS NOT NULL AND st_abbr NOT IN (SELECT st_abbr FROM states)
    END) AS n_rows
    FROM (
        SELECT feed, unnest(['not_null', 'label_length', 'sex_chk', 'state_fk']) AS rule_name
        FROM (VALUES ('national'), ('state')) AS feeds (feed)
    ) LEFT JOIN parsed ON feed = if(is_national, 'national', 'state')
    GROUP BY feed, rule_name
)
SELECT *, max(n_rows) OVER () = 0 AS published FROM counted

-- The state feed summed to the national grain.
SELECT nm_label, sex_code, yob, sum(total)::BIGINT AS state_total FROM state_counts GROUP BY ALL

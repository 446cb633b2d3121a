-- Revisions, withdrawals and late arrivals per UTC day of issue and state.
SELECT make_timestamp(epoch_us(issued_at))::DATE AS issue_day, st_abbr, count(*) AS n_revisions,
    count(*) FILTER (total IS NULL) AS n_withdrawals,
    count(*) FILTER (epoch_us(received_at) - epoch_us(issued_at) > 86400000000) AS n_late
FROM (SELECT DISTINCT * FROM count_revisions)
GROUP BY ALL

SELECT app_name, puzzle_language, age_days, count(*) AS n_installs,
       count(retention_ts) AS n_retained,
       count(*) FILTER (return_received_ts < install_date + age_days) AS n_known,
       (n_retained - n_known) / nullif(n_retained, 0) AS missed_share
FROM (SELECT *, unnest(range(8, 16))::INT AS age_days FROM install_outcomes)
WHERE observed AND install_date <= '2024-04-16'
GROUP BY app_name, puzzle_language, age_days

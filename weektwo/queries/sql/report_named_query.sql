SELECT install_date, app_name, count(*) AS n_rows, count(retention_ts) AS n_retained,
       count(*) - count(retention_predict) AS n_unscored
FROM stored_report
WHERE puzzle_language = 'En' AND install_date BETWEEN '2024-01-05' AND '2024-02-29'
GROUP BY ALL

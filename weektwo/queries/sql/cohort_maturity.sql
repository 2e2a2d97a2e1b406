SELECT app_name, puzzle_language, install_date, n_installs,
       (DATE '2024-05-01' - install_date)::INT AS age_days, age_days - 1 AS days_of_data,
       CASE WHEN age_days <= 7 THEN 'skip' WHEN age_days <= 14 THEN 'predict'
            ELSE 'evaluate' END AS mode,
       count(user_id) AS n_stored
FROM (SELECT app_name, puzzle_language, install_date, count(*) AS n_installs
      FROM merged_installs GROUP BY ALL)
LEFT JOIN stored_report USING (app_name, puzzle_language, install_date)
GROUP BY app_name, puzzle_language, install_date, n_installs

SELECT app_name, puzzle_language, count(*) FILTER (was_stored) AS n_before,
       count(*) FILTER (NOT was_stored) AS n_appended, count(*) AS n_after
FROM (
    SELECT *, true AS was_stored FROM stored_report
    UNION ALL
    SELECT *, false
    FROM built_report ANTI JOIN stored_report USING (app_name, puzzle_language, install_date)
    WHERE install_date <= '2024-04-23'
)
GROUP BY ALL

SELECT install_date, retention_predict, app_name, platform, puzzle_language, count(*) AS n_players
FROM stored_report
WHERE retention_predict IS NOT NULL
GROUP BY ALL

SELECT c.app_name, c.puzzle_language, c.install_date, c.install_date - 56 AS window_start,
       c.install_date - 1 AS window_end, (c.install_date - 1) || '(56)' AS model_name,
       count(user_id) AS n_rows, count(load_days + challenge_gids + challenge_games) AS n_usable,
       count(load_days + challenge_gids + challenge_games) FILTER (retention_ts IS NOT NULL)
           AS n_retained,
       count(DISTINCT h.install_date) AS n_dates, n_retained / nullif(n_usable, 0) AS retained_share
FROM (SELECT DISTINCT app_name, puzzle_language, install_date FROM stored_report) c
LEFT JOIN stored_report h ON h.app_name = c.app_name AND h.puzzle_language = c.puzzle_language
    AND h.install_date BETWEEN c.install_date - 56 AND c.install_date - 1
GROUP BY c.app_name, c.puzzle_language, c.install_date

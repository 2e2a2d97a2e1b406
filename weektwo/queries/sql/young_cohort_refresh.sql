SELECT install_date, retention_predict_m AS retention_predict, app_name, platform,
       puzzle_language, count(*) AS n_players
FROM scored_build
WHERE install_date BETWEEN '2024-04-17' AND '2024-04-23' AND model_id IS NOT NULL
GROUP BY ALL

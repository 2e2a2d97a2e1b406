SELECT app_name, puzzle_language, model_id, model_version, model_name, n_leaves,
       count(user_id) AS n_rows, count(load_days + challenge_gids + challenge_games) AS n_usable,
       count(load_days + challenge_gids + challenge_games) FILTER (retention_predict IS NULL)
           AS n_waiting
FROM latest_models
JOIN (SELECT model_id, count(*) AS n_leaves FROM tree_nodes WHERE left_no = -1 GROUP BY ALL)
    USING (model_id)
FULL JOIN stored_report USING (app_name, puzzle_language)
GROUP BY ALL

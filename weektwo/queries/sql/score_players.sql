SELECT user_id, app_name, platform, puzzle_language, install_date, model_id, leaf_no,
       probability, retention_predict_m, retention_status_m
FROM scored_rows

SELECT * FROM saved_models
QUALIFY model_version = max(model_version) OVER (PARTITION BY app_name, puzzle_language)

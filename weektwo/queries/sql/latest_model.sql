SELECT * FROM latest_models

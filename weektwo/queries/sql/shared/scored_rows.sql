SELECT * FROM scored_by_all WHERE model_id IN (SELECT model_id FROM latest_models)

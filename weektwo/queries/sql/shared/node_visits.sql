SELECT r AS player, model_id, 0 AS node_no, '' AS via_feature, 0::DOUBLE AS via_probability
FROM usable_rows r JOIN saved_models USING (app_name, puzzle_language)
UNION ALL
SELECT player, model_id,
       IF((to_json(player) ->> feature)::BIGINT <= threshold, left_no, right_no),
       feature, n_retained / (n_churned + n_retained)
FROM node_visits JOIN tree_nodes USING (model_id, node_no)
WHERE left_no != -1

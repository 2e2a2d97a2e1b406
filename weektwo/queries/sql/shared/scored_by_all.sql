SELECT player.*, model_id, node_no AS leaf_no, n_retained AS leaf_retained,
       n_churned + n_retained AS leaf_rows, n_retained / (n_churned + n_retained) AS probability,
       (n_retained > n_churned)::INT AS retention_predict_m,
       (n_retained > n_churned)::INT = player.retention_status_m AS is_right
FROM node_visits JOIN tree_nodes USING (model_id, node_no)
WHERE left_no = -1

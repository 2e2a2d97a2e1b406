SELECT model_id, node_no, count(via_feature) AS n_rows,
       count(*) FILTER (player.retention_status_m = 1) AS n_retained
FROM tree_nodes LEFT JOIN node_visits USING (model_id, node_no)
WHERE model_id IN (SELECT model_id FROM latest_models)
GROUP BY ALL

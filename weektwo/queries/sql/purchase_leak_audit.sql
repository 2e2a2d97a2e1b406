WITH RECURSIVE walk AS (
    SELECT r AS player, model_id, 0 AS node_no FROM scored_rows r
    UNION ALL
    SELECT player, model_id,
           IF(IF(feature = 'iap_status_m' AND player.first_iap_date > player.install_date + 6,
                 0, (to_json(player) ->> feature)::BIGINT) <= threshold, left_no, right_no)
    FROM walk JOIN tree_nodes USING (model_id, node_no)
    WHERE left_no != -1
), twice AS (
    SELECT player.*, (n_retained > n_churned)::INT AS honest_class
    FROM walk JOIN tree_nodes USING (model_id, node_no)
    WHERE left_no = -1
)
SELECT app_name, puzzle_language, count(*) AS n_rows, count(first_iap_date) AS n_payers,
       count(*) FILTER (first_iap_date > install_date + 6) AS n_leaked,
       count(*) FILTER (honest_class != retention_predict_m) AS n_flipped,
       avg(is_right::INT) AS accuracy,
       avg((honest_class = retention_status_m)::INT) AS accuracy_without_leak
FROM twice
GROUP BY ALL

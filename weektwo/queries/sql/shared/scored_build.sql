WITH RECURSIVE walk AS (
    SELECT r AS player, model_id, 0 AS node_no
    FROM built_report r LEFT JOIN latest_models USING (app_name, puzzle_language)
    UNION ALL
    SELECT player, model_id,
           IF(CASE feature
                  WHEN 'level_max' THEN coalesce(player.level_max, 0)
                  WHEN 'load_days' THEN player.load_days
                  WHEN 'challenge_gids' THEN player.challenge_gids
                  WHEN 'challenge_games' THEN player.challenge_games
                  WHEN 'coin_after' THEN coalesce(player.coin_after, 200)
                  WHEN 'enjoy_status_m' THEN coalesce((player.enjoy_status = 'enjoy-yes')::INT, -1)
                  ELSE (player.first_iap_date IS NOT NULL)::INT
              END <= threshold, left_no, right_no)
    FROM walk JOIN tree_nodes USING (model_id, node_no)
    WHERE left_no != -1
)
SELECT player.*, model_id, (player.retention_ts IS NOT NULL)::INT AS retention_status_m,
       (n_retained > n_churned)::INT AS retention_predict_m
FROM walk LEFT JOIN tree_nodes USING (model_id, node_no)
WHERE left_no = -1 OR model_id IS NULL

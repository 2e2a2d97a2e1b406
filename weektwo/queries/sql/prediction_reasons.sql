WITH steps AS (
    SELECT player, node_no, left_no, via_feature,
           n_retained / (n_churned + n_retained) AS here, here - via_probability AS change,
           row_number() OVER (PARTITION BY player, node_no) AS copy_no
    FROM node_visits JOIN tree_nodes USING (model_id, node_no)
    WHERE model_id IN (SELECT model_id FROM latest_models)
)
SELECT player.user_id, player.app_name, player.platform, player.puzzle_language,
       player.install_date, min(here) FILTER (node_no = 0) AS base_probability,
       sum(IF(via_feature = 'level_max', change, 0)) AS by_level_max,
       sum(IF(via_feature = 'load_days', change, 0)) AS by_load_days,
       sum(IF(via_feature = 'challenge_gids', change, 0)) AS by_challenge_gids,
       sum(IF(via_feature = 'challenge_games', change, 0)) AS by_challenge_games,
       sum(IF(via_feature = 'coin_after', change, 0)) AS by_coin_after,
       sum(IF(via_feature = 'enjoy_status_m', change, 0)) AS by_enjoy_status_m,
       sum(IF(via_feature = 'iap_status_m', change, 0)) AS by_iap_status_m,
       min(here) FILTER (left_no = -1) AS probability
FROM steps
GROUP BY player, copy_no

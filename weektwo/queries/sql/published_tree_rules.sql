WITH RECURSIVE places AS (
    SELECT model_id, 0 AS node_no, '' AS turns FROM saved_models
    UNION ALL
    SELECT model_id, unnest([left_no, right_no]), turns || unnest(['L', 'R'])
    FROM places JOIN tree_nodes USING (model_id, node_no)
    WHERE left_no != -1
),
bounds AS (
    SELECT below.model_id, below.node_no, feature,
           below.turns[length(above.turns) + 1] = 'L' AS is_upper,
           min(threshold) AS lowest, max(threshold) AS highest
    FROM places above JOIN tree_nodes USING (model_id, node_no)
    JOIN places below ON below.model_id = above.model_id AND below.turns != above.turns
                     AND starts_with(below.turns, above.turns)
    GROUP BY ALL
),
rules AS (
    SELECT model_id, node_no, string_agg(
        printf('%s %s %.1f', feature, IF(is_upper, '<=', '>'), IF(is_upper, lowest, highest)),
        ' and ' ORDER BY list_position(['level_max', 'load_days', 'challenge_gids',
            'challenge_games', 'coin_after', 'enjoy_status_m', 'iap_status_m'], feature), is_upper
    ) AS rule
    FROM bounds
    GROUP BY ALL
),
later AS (
    SELECT model_id, node_no, count(*) AS n_later, avg(player.retention_status_m) AS later_share
    FROM node_visits JOIN saved_models USING (model_id)
    WHERE player.install_date > train_end
    GROUP BY ALL
)
SELECT model_id, node_no, app_name, puzzle_language, model_version, model_name,
       (row_number() OVER (PARTITION BY model_id ORDER BY turns))::INT AS line_no,
       length(turns)::INT AS depth, left_no = -1 AS is_leaf, coalesce(rule, '') AS rule,
       n_churned + n_retained AS n_samples, n_retained / n_samples AS probability,
       (n_retained > n_churned)::INT AS node_class, 2 * probability * (1 - probability) AS gini,
       coalesce(n_later, 0) AS n_later, later_share
FROM tree_nodes JOIN saved_models USING (model_id) JOIN places USING (model_id, node_no)
LEFT JOIN rules USING (model_id, node_no) LEFT JOIN later USING (model_id, node_no)

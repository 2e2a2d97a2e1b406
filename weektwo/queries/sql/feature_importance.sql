WITH impurities AS (
    SELECT model_id, node_no,
           coalesce(2 * n_retained * (n_rows - n_retained) / nullif(n_rows, 0), 0) AS impurity
    FROM node_rows
), splits AS (
    SELECT t.model_id, t.feature, p.impurity - l.impurity - r.impurity AS split_gain
    FROM tree_nodes t
    JOIN impurities p ON p.model_id = t.model_id AND p.node_no = t.node_no
    JOIN impurities l ON l.model_id = t.model_id AND l.node_no = t.left_no
    JOIN impurities r ON r.model_id = t.model_id AND r.node_no = t.right_no
), gains AS (
    SELECT model_id, feature, count(split_gain) AS n_splits, coalesce(sum(split_gain), 0) AS gain
    FROM (SELECT model_id, unnest(['level_max', 'load_days', 'challenge_gids', 'challenge_games',
                                   'coin_after', 'enjoy_status_m', 'iap_status_m']) AS feature
          FROM latest_models)
    LEFT JOIN splits USING (model_id, feature)
    GROUP BY ALL
)
SELECT *, gain / nullif(sum(gain) OVER (PARTITION BY model_id), 0) AS importance FROM gains

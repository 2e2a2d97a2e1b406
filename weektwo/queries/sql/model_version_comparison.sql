WITH pairs AS (
    SELECT new.model_id, old.model_id AS previous_model_id,
           greatest(new.train_end, old.train_end) AS seen_until
    FROM saved_models new
    ASOF JOIN saved_models old ON new.app_name = old.app_name
        AND new.puzzle_language = old.puzzle_language AND new.model_version > old.model_version
), verdicts AS (
    SELECT model_id, install_date, is_right, count(*) AS n,
           [level_max, load_days, challenge_gids, challenge_games, coin_after, enjoy_status_m,
            iap_status_m, retention_status_m] AS example
    FROM scored_by_all GROUP BY ALL
)
SELECT p.model_id, previous_model_id, coalesce(sum(new.n), 0)::BIGINT AS n_rows,
       sum(IF(new.is_right AND old.is_right, new.n, 0))::BIGINT AS both_right,
       sum(IF(new.is_right AND NOT old.is_right, new.n, 0))::BIGINT AS only_new_right,
       sum(IF(NOT new.is_right AND old.is_right, new.n, 0))::BIGINT AS only_old_right,
       sum(IF(NOT new.is_right AND NOT old.is_right, new.n, 0))::BIGINT AS both_wrong,
       (only_new_right - only_old_right) / nullif(n_rows, 0) AS accuracy_gain
FROM pairs p
LEFT JOIN verdicts new ON new.model_id = p.model_id AND new.install_date > seen_until
LEFT JOIN verdicts old ON old.model_id = previous_model_id
    AND old.install_date = new.install_date AND old.example = new.example
GROUP BY p.model_id, previous_model_id

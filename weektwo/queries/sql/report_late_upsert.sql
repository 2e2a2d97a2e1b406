WITH earlier AS (
    SELECT user_id, app_name, platform, puzzle_language, install_date,
           max(level) FILTER (seen AND type = 'play_level') AS level_max,
           count(DISTINCT event_date) FILTER (seen) AS load_days,
           count(DISTINCT challenge_date) FILTER (seen) AS challenge_gids,
           count(DISTINCT (ts, level, challenge_date))
               FILTER (seen AND challenge_date IS NOT NULL) AS challenge_games,
           last(coin_after ORDER BY ts, coin_after)
               FILTER (seen AND coin_after IS NOT NULL) AS coin_after,
           last(name ORDER BY ts, name) FILTER (seen AND name IS NOT NULL) AS enjoy_status,
           min(ts) FILTER (day_no BETWEEN 7 AND 13) AS retention_ts
    FROM (SELECT *, counted AND day_no BETWEEN 0 AND 6 AS seen FROM install_events)
    WHERE received_ts < '2024-04-15'
    GROUP BY ALL
), compared AS (
    SELECT b.*,
           CASE WHEN coalesce(e.load_days, 0) = 0 THEN 'inserted'
                WHEN (e.level_max, e.load_days, e.challenge_gids, e.challenge_games, e.coin_after,
                      e.enjoy_status, e.retention_ts) IS DISTINCT FROM
                     (b.level_max, b.load_days, b.challenge_gids, b.challenge_games, b.coin_after,
                      b.enjoy_status, b.retention_ts) THEN 'updated'
                ELSE 'unchanged' END AS action
    FROM scored_build b
    LEFT JOIN earlier e USING (user_id, app_name, platform, puzzle_language, install_date)
)
SELECT * EXCLUDE (model_id, retention_status_m, retention_predict_m)
         REPLACE (IF(action = 'unchanged', retention_predict_m, NULL) AS retention_predict)
FROM compared

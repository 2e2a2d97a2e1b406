SELECT s.* REPLACE (coalesce(c.retention_predict_m, s.retention_predict) AS retention_predict)
FROM stored_report s
LEFT JOIN (
    SELECT DISTINCT app_name, puzzle_language, level_max, load_days, challenge_gids,
           challenge_games, coin_after, enjoy_status, iap_status_m, retention_predict_m
    FROM scored_rows
) c ON c.app_name = s.app_name AND c.puzzle_language = s.puzzle_language
   AND c.level_max = coalesce(s.level_max, 0) AND c.load_days = s.load_days
   AND c.challenge_gids = s.challenge_gids AND c.challenge_games = s.challenge_games
   AND c.coin_after = coalesce(s.coin_after, 200)
   AND c.enjoy_status IS NOT DISTINCT FROM s.enjoy_status
   AND c.iap_status_m = (s.first_iap_date IS NOT NULL)::INT

SELECT app_name, puzzle_language, install_date, retention_status_m,
       unnest(['level_max', 'load_days', 'challenge_gids', 'challenge_games', 'coin_after',
               'enjoy_status_m', 'iap_status_m']) AS feature,
       unnest([level_max, load_days, challenge_gids, challenge_games, coin_after,
               enjoy_status_m, iap_status_m]) AS value
FROM usable_rows

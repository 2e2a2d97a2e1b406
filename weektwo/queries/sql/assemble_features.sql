SELECT user_id, app_name, platform, puzzle_language, install_date,
       level_max::DOUBLE AS level_max, load_days::DOUBLE AS load_days,
       challenge_gids::DOUBLE AS challenge_gids, challenge_games::DOUBLE AS challenge_games,
       coin_after::DOUBLE AS coin_after, enjoy_status_m::DOUBLE AS enjoy_status_m,
       iap_status_m::DOUBLE AS iap_status_m, retention_status_m
FROM usable_rows

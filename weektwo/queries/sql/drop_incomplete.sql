SELECT * FROM stored_report WHERE load_days + challenge_gids + challenge_games IS NOT NULL

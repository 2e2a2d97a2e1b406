SELECT user_id, app_name, platform, puzzle_language, install_date, challenge_gids, challenge_games
FROM built_report

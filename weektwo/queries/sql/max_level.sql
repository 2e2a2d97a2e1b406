SELECT user_id, app_name, platform, puzzle_language, install_date, level_max FROM built_report

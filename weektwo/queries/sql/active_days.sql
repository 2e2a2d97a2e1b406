SELECT user_id, app_name, platform, puzzle_language, install_date, load_days FROM built_report

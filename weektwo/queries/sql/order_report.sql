SELECT * FROM stored_report ORDER BY app_name, platform, puzzle_language, install_date, user_id

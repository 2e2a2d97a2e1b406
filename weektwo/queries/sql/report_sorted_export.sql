SELECT *, rank() OVER (ORDER BY app_name, platform, puzzle_language, install_date, user_id)
              AS position
FROM stored_report

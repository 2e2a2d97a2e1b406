SELECT user_id, app_name, platform, puzzle_language, install_date, day_no, ts, source
FROM install_events
WHERE day_no BETWEEN 7 AND 13

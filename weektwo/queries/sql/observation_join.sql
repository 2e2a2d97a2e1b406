SELECT user_id, app_name, platform, puzzle_language, install_date, day_no, ts, type
FROM install_events
WHERE counted AND day_no BETWEEN 0 AND 6

SELECT user_id, app_name, platform, puzzle_language, ts, source, counted AS is_counted
FROM player_events

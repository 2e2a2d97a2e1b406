SELECT DISTINCT user_id, app_name, platform, puzzle_language, ts, level, challenge_date,
       coin_after, name, type, event_date
FROM player_events
WHERE counted

SELECT user_id, app_name, platform, puzzle_language, ts, level, challenge_date, coin_after,
       name, type
FROM player_events
WHERE type = 'challege_play_level'
